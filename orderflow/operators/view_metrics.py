"""Batch reports over the product-view and order-status-view messages.

Messages are first made distinct on (topic, partition, offset) and decoded;
every report then aggregates per product, order or member *before* joining a
dimension table, so the hot product (about a tenth of all views) is collapsed
by the map-side partial aggregate rather than landing in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.messages import (
    ORDER_VIEW_TOPIC, PRODUCT_VIEW_TOPIC, decode_view_value, decoded_messages,
    distinct_messages, encode_view_value, value_text,
)
from orderflow.operators.joins import join_dimension, key_flag

# DuckDB form of the decoding, shared by the statements below.
DECODED_VIEWS_SQL = """
WITH dm AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         decode(value) AS txt
  FROM view_messages),
arr AS (
  SELECT topic, "partition", "offset", "timestamp", txt,
         regexp_extract(txt, '^[ \\t\\r\\n]*\\[[ \\t\\r\\n]*(-?(?:0|[1-9][0-9]*))[ \\t\\r\\n]*,'
                             '[ \\t\\r\\n]*(-?(?:0|[1-9][0-9]*))[ \\t\\r\\n]*\\][ \\t\\r\\n]*$', ['u', 'i']) AS m
  FROM dm),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp",
         try_cast(m.u AS BIGINT) AS user_id, try_cast(m.i AS BIGINT) AS item_id
  FROM arr
  WHERE try_cast(m.u AS BIGINT) IS NOT NULL AND try_cast(m.i AS BIGINT) IS NOT NULL)
"""

DECODE_VIEW_MESSAGES_SQL = DECODED_VIEWS_SQL + """
SELECT topic, "partition" AS partition, "offset" AS offset, "timestamp" AS timestamp, user_id, item_id
FROM decoded
"""


def decode_view_messages(messages: DataFrame) -> DataFrame:
    """Every valid message of either topic with numeric user_id and item_id."""
    return decoded_messages(messages)


VIEW_MESSAGE_REJECTS_SQL = DECODED_VIEWS_SQL + """
SELECT d.topic, d."partition" AS partition, d."offset" AS offset, d.txt AS value_text
FROM dm d
WHERE NOT EXISTS (SELECT 1 FROM decoded v
                  WHERE v.topic = d.topic AND v."partition" = d."partition" AND v."offset" = d."offset")
"""


def view_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be decoded, with the value as text."""
    m = distinct_messages(messages.select("topic", "partition", "offset", "value"))
    return (m.where(decode_view_value(F.col("value")).isNull())
             .select("topic", "partition", "offset", value_text(F.col("value")).alias("value_text")))


TAG_VIEW_WINDOWS_SQL = """
SELECT DISTINCT topic, "partition" AS partition, "offset" AS offset,
       to_timestamp(floor(epoch("timestamp") / 5) * 5) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 5) * 5 + 5) AS window_end
FROM view_messages
"""


def tag_view_windows(messages: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Every distinct message, valid or not, with its epoch-aligned tumbling window."""
    m = distinct_messages(messages.select("topic", "partition", "offset", "timestamp"))
    w = F.window("timestamp", size)
    return m.select("topic", "partition", "offset",
                    w.start.alias("window_start"), w.end.alias("window_end"))


def publish_view_events(messages: DataFrame) -> DataFrame:
    """Valid events re-encoded as keyless messages: topic, null key, '[user, item]' bytes."""
    d = decoded_messages(messages)
    return d.select("topic", F.lit(None).cast("binary").alias("key"),
                    encode_view_value(F.col("user_id"), F.col("item_id")).alias("value"))


def product_views(messages: DataFrame) -> DataFrame:
    """Valid, distinct product views: partition, offset, timestamp, user_id, product_id."""
    return decoded_messages(messages, PRODUCT_VIEW_TOPIC).select(
        "partition", "offset", "timestamp", "user_id", F.col("item_id").alias("product_id"))


def order_views(messages: DataFrame) -> DataFrame:
    """Valid, distinct order-status views: partition, offset, timestamp, user_id, order_id."""
    return decoded_messages(messages, ORDER_VIEW_TOPIC).select(
        "partition", "offset", "timestamp", "user_id", F.col("item_id").alias("order_id"))


VIEW_TO_ORDER_CONVERSION_SQL = DECODED_VIEWS_SQL + """,
v AS (SELECT item_id AS product_id, count(*) AS views FROM decoded WHERE topic = 'productview' GROUP BY 1),
o AS (SELECT product_id, count(*) AS orders FROM order_rows GROUP BY 1)
SELECT coalesce(v.product_id, o.product_id) AS product_id, coalesce(v.views, 0) AS views,
       coalesce(o.orders, 0) AS orders,
       CASE WHEN coalesce(v.views, 0) = 0 THEN NULL ELSE coalesce(o.orders, 0) / v.views END AS conversion
FROM v FULL OUTER JOIN o ON v.product_id = o.product_id
"""


def view_to_order_conversion(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: views, orders and orders per view."""
    v = product_views(messages).groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    o = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    j = v.join(o, "product_id", "full_outer")
    views = F.coalesce(F.col("views"), F.lit(0)).cast("long")
    orders_n = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    return j.select("product_id", views.alias("views"), orders_n.alias("orders"),
                    F.when(views > 0, orders_n / views).cast("double").alias("conversion"))


TOP_VIEWED_PRODUCTS_DAILY_SQL = DECODED_VIEWS_SQL + """,
c AS (SELECT CAST("timestamp" AS DATE) AS day, item_id AS product_id, count(*) AS views
      FROM decoded WHERE topic = 'productview' GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, product_id) AS INTEGER) AS rank,
             product_id, views FROM c)
SELECT day, rank, product_id, views FROM r WHERE rank <= 10
"""


def top_viewed_products_daily(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k most viewed products (ties by smaller id) with rank 1..k."""
    per_day = (product_views(messages)
               .groupBy(F.to_date("timestamp").alias("day"), "product_id")
               .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("day").orderBy(F.desc("views"), "product_id")
    return (per_day.withColumn("rank", F.row_number().over(w).cast("int"))
                   .where(F.col("rank") <= k).select("day", "rank", "product_id", "views"))


CATEGORY_DAILY_VIEWS_SQL = DECODED_VIEWS_SQL + """
SELECT CAST(d."timestamp" AS DATE) AS day, p.category, count(*) AS views
FROM decoded d LEFT JOIN product_rows p ON p.product_id = d.item_id
WHERE d.topic = 'productview'
GROUP BY 1, 2
"""


def category_daily_views(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Product views per UTC day and category (null category for unknown products)."""
    per_product = (product_views(messages)
                   .groupBy(F.to_date("timestamp").alias("day"), "product_id")
                   .agg(F.count(F.lit(1)).alias("views")))
    j = join_dimension(per_product, products.select("product_id", "category"), "product_id", "left")
    return j.groupBy("day", "category").agg(F.sum("views").cast("long").alias("views"))


ORDER_VIEW_STATUS_SHARE_SQL = DECODED_VIEWS_SQL + """,
v AS (SELECT CAST(d."timestamp" AS DATE) AS day,
             CASE WHEN NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = d.item_id) THEN 'unknown'
                  WHEN EXISTS (SELECT 1 FROM completion_rows c WHERE c.order_id = d.item_id) THEN 'completed'
                  ELSE 'pending' END AS state
      FROM decoded d WHERE d.topic = 'orderview')
SELECT day, count(*) FILTER (WHERE state = 'pending') AS pending_views,
       count(*) FILTER (WHERE state = 'completed') AS completed_views,
       count(*) FILTER (WHERE state = 'unknown') AS unknown_views
FROM v GROUP BY day
"""


def order_view_status_share(messages: DataFrame, orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Per UTC day, order-status views of pending, completed and unknown orders."""
    per_order = (order_views(messages)
                 .groupBy(F.to_date("timestamp").alias("day"), "order_id")
                 .agg(F.count(F.lit(1)).alias("views")))
    j = (per_order.join(key_flag(orders, "order_id", "_known"), "order_id", "left")
                  .join(key_flag(completions, "order_id", "_done"), "order_id", "left"))
    known = F.coalesce(F.col("_known"), F.lit(False))
    done = F.coalesce(F.col("_done"), F.lit(False))
    views = F.col("views")
    return j.groupBy("day").agg(
        F.sum(F.when(known & ~done, views).otherwise(0)).cast("long").alias("pending_views"),
        F.sum(F.when(known & done, views).otherwise(0)).cast("long").alias("completed_views"),
        F.sum(F.when(~known, views).otherwise(0)).cast("long").alias("unknown_views"))


MEMBER_VIEW_ACTIVITY_SQL = DECODED_VIEWS_SQL + """
SELECT d.user_id, count(*) AS views, count(DISTINCT d.item_id) AS distinct_products,
       EXISTS (SELECT 1 FROM members m WHERE m.user_id = d.user_id) AS known_member
FROM decoded d WHERE d.topic = 'productview'
GROUP BY d.user_id
"""


def member_view_activity(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Per viewing user: product views, distinct products and whether a known member."""
    per_pair = (product_views(messages).groupBy("user_id", "product_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("views"), F.count(F.lit(1)).alias("distinct_products"))
    j = per_user.join(key_flag(members, "user_id", "known_member"), "user_id", "left")
    return j.select("user_id", "views", "distinct_products",
                    F.coalesce(F.col("known_member"), F.lit(False)).alias("known_member"))


ORDER_VIEW_COUNTS_SQL = DECODED_VIEWS_SQL + """
SELECT d.item_id AS order_id, count(*) AS views, min(d."timestamp") AS first_view_at,
       max(d."timestamp") AS last_view_at,
       EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = d.item_id) AS known_order
FROM decoded d WHERE d.topic = 'orderview'
GROUP BY d.item_id
"""


def order_view_counts(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per viewed order: views, first and last view time, and whether the order exists."""
    per_order = order_views(messages).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("views"), F.min("timestamp").alias("first_view_at"),
        F.max("timestamp").alias("last_view_at"))
    j = per_order.join(key_flag(orders, "order_id", "known_order"), "order_id", "left")
    return j.select("order_id", "views", "first_view_at", "last_view_at",
                    F.coalesce(F.col("known_order"), F.lit(False)).alias("known_order"))


ORDER_VIEW_ORPHANS_SQL = DECODED_VIEWS_SQL + """
SELECT d."partition" AS partition, d."offset" AS offset, d.user_id, d.item_id AS order_id
FROM decoded d
WHERE d.topic = 'orderview' AND NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = d.item_id)
"""


def order_view_orphans(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid order-status views whose order does not exist."""
    v = order_views(messages)
    viewed = v.select("order_id").distinct()
    unknown = viewed.join(orders.select("order_id"), "order_id", "left_anti")
    return v.join(unknown, "order_id", "left_semi").select("partition", "offset", "user_id", "order_id")


def approx_distinct_viewers_per_product(messages: DataFrame) -> DataFrame:
    """Per product, the number of its distinct viewers, without error.

    (product, user) pairs are de-duplicated by a partial aggregate before the
    shuffle and hash-spread on both columns, so a hot product's viewers are
    spread over all tasks and no group is held in memory.
    """
    pairs = product_views(messages).select("product_id", "user_id").distinct()
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("viewers_estimate"))
