"""View messages of the 'productview' and 'orderview' topics.

A message value is the UTF-8 JSON array ``[user_id, item_id]``; item_id is a
product id on 'productview' and an order id on 'orderview'.  Messages carry no
event time: the source's record ``timestamp`` is the only time they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.partitioning import parts_for

PRODUCT_VIEW_TOPIC = "productview"
ORDER_VIEW_TOPIC = "orderview"

# The identity of a message within the stream; repeated deliveries share it.
MESSAGE_KEY = ["topic", "partition", "offset"]

_INTEGER = r"[ \t\r\n]*(-?(?:0|[1-9][0-9]*))[ \t\r\n]*"
_PAIR = rf"\A[ \t\r\n]*\[{_INTEGER},{_INTEGER}\][ \t\r\n]*\z"


def value_text(value) -> Column:
    """The message value as UTF-8 text, invalid bytes as U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def decode_view_value(value) -> Column:
    """struct<user_id, item_id> of a message value, or null when it is not valid.

    Valid means: a JSON array of exactly two integers that fit in 64 bits,
    neither null, with any white space around the tokens.  ``[1, 42]`` and
    ``[1,42]`` decode alike.
    """
    text = value_text(value)
    first, second = (F.regexp_extract(text, _PAIR, i).try_cast("bigint") for i in (1, 2))
    return F.when(first.isNotNull() & second.isNotNull(),
                  F.struct(first.alias("user_id"), second.alias("item_id")))


def encode_view_value(user_id, item_id) -> Column:
    """UTF-8 bytes of ``[user_id, item_id]`` with one space after the comma."""
    return F.encode(F.format_string("[%d, %d]", user_id, item_id), "UTF-8")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated deliveries count once.

    Spark sorts the messages for this, so each task gets a bounded number of them.
    """
    return messages.repartition(parts_for(messages), *MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def decoded_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Valid, distinct messages as topic, partition, offset, timestamp, user_id, item_id.

    Values are about as long as the two numbers they hold, so removing repeats
    first costs no more shuffling, and it spreads the decoding over all tasks.
    """
    m = messages
    if topic is not None:
        m = m.where(F.col("topic") == topic)
    m = distinct_messages(m.select("topic", "partition", "offset", "timestamp", "value"))
    d = m.select("topic", "partition", "offset", "timestamp",
                 decode_view_value(F.col("value")).alias("v"))
    return d.where(F.col("v").isNotNull()).select(
        "topic", "partition", "offset", "timestamp",
        F.col("v.user_id").alias("user_id"), F.col("v.item_id").alias("item_id"))
