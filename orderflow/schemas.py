"""Declared schemas of the shop's tables, records and messages."""

from __future__ import annotations

from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
])

CATALOG_NAMES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("name", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

COMPLETIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

# One text line of a lake file.
LAKE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# The columns a Kafka source gives; file replays of the topics use the same.
VIEW_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PAIR_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("weight", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

# Warehouse tables built from the lake.
WAREHOUSE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("ordered_at", T.TimestampType()),
])

WAREHOUSE_COMPLETIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("completed_at", T.TimestampType()),
])

TABLES = {
    "members": MEMBERS,
    "product_rows": PRODUCTS,
    "catalog_names": CATALOG_NAMES,
    "order_rows": ORDERS,
    "completion_rows": COMPLETIONS,
    "order_requests": ORDER_REQUESTS,
    "lake_lines": LAKE_LINES,
    "view_messages": VIEW_MESSAGES,
    "pair_events": PAIR_EVENTS,
}
