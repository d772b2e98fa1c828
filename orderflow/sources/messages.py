"""Message sources and sinks for the view topics.

With a Kafka connector on the classpath the topics are read and written with
the ``kafka`` format.  Without one (tests, offline replays) the same columns
are kept in Parquet files, one folder per topic, which a file stream reads in
arrival order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas


def publish_messages(messages: DataFrame, target: dict) -> None:
    """Write (topic, key, value) rows to their topics.

    ``target["format"]`` is ``"kafka"`` (with ``kafka.bootstrap.servers`` and
    other options) or a file format with a ``path``.  Any failed write raises,
    which fails the job instead of losing messages silently.
    """
    fmt = target.get("format", "kafka")
    rows = messages.select("topic", "key", "value")
    if fmt == "kafka":
        options = {k: v for k, v in target.items() if k != "format"}
        rows.write.format("kafka").options(**options).save()
    else:
        rows.write.mode("append").partitionBy("topic").format(fmt).save(target["path"])


def starting_offsets_json(topic: str, offsets: dict[int, int], partitions: int) -> str:
    """Kafka ``startingOffsets`` JSON for a topic of ``partitions`` partitions (-2 earliest, -1 latest).

    Kafka's source wants every partition named; those not in ``offsets`` start at the earliest.
    """
    unknown = sorted(p for p in offsets if not 0 <= p < partitions)
    if unknown:
        raise ValueError(f"topic {topic} has {partitions} partitions, but offsets name {unknown}")
    return json.dumps({topic: {str(p): int(offsets.get(p, -2)) for p in range(partitions)}})


def read_view_stream(spark: SparkSession, source: dict, topic: str | None = None,
                     offsets: dict[int, int] | None = None, partitions: int | None = None) -> DataFrame:
    """A stream of view messages with the Kafka source's columns.

    ``source["format"]`` is ``"kafka"`` (options passed through) or
    ``"parquet"`` with a ``path`` of replay files; ``maxFilesPerTrigger``
    bounds one micro-batch.  ``offsets`` gives a start per partition
    of a Kafka topic (-2 earliest, -1 latest; unlisted partitions start at
    earliest) and needs ``partitions``, the topic's number of partitions.
    Replay files are read whole; ``start_views_from_offsets`` filters them.
    """
    fmt = source.get("format", "kafka")
    if offsets and (fmt != "kafka" or topic is None or partitions is None):
        raise ValueError("offsets need a Kafka source, a topic and its number of partitions")
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in source.items():
            if k != "format":
                reader = reader.option(k, v)
        if topic is not None:
            reader = reader.option("subscribe", topic)
            if offsets:
                reader = reader.option("startingOffsets", starting_offsets_json(topic, offsets, partitions))
            else:
                reader = reader.option("startingOffsets", "earliest")
        return reader.load()
    reader = spark.readStream.schema(schemas.VIEW_MESSAGES).format(fmt)
    if "maxFilesPerTrigger" in source:
        reader = reader.option("maxFilesPerTrigger", source["maxFilesPerTrigger"])
    stream = reader.load(source["path"]).select(*schemas.VIEW_MESSAGES.fieldNames())
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    return stream
