"""Upkeep of the raw lake: fewer files, late rows, and erased users."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.envelope import COMPLETIONS_TABLE, HEADER, ORDERS_TABLE
from orderflow.functions.messages import value_text
from orderflow.operators.keys import assign_sequential_ids
from orderflow.plans import lake as lk
from orderflow.plans import refresh as rf
from orderflow.session import stored
from orderflow.sources.lake_files import write_lake_file

# ---------------------------------------------------------------- compaction

COMPACT_LAKE_SQL = """
WITH e AS (""" + lk.PARSE_LAKE_ENVELOPES_SQL + """)
SELECT table_name, record_id, emitted_at, payload FROM e
QUALIFY row_number() OVER (PARTITION BY table_name, payload ORDER BY emitted_at DESC, batch_id DESC, line_no DESC) = 1
"""


def newest_copies(lines: DataFrame) -> DataFrame:
    """One record line of each table and payload: the one emitted last, ties by batch and line.

    Lines are compared by the SHA-256 of their payload and kept as they are; a
    line that has no payload is a copy only of equal lines.
    """
    envelopes = lk.parse_lake_envelopes(lines, with_value=True)
    line = F.struct("emitted_at", "batch_id", "line_no", "value")
    newest = envelopes.groupBy("table_name", F.sha2(F.coalesce("payload", "value"), 256).alias("content")).agg(F.max(line).alias("line"))
    return newest.select("table_name", "line.*")


def compact_lake(store: rf.LakeStore, existing: DataFrame | None = None) -> None:
    """Rewrite the lake as one file per table, keeping one copy of each record.

    The files take the largest batch number of the lake, so the next batch gets
    the same number as before.  Records keep their order.  ``existing`` has
    lines landed outside the store; they are in the store afterwards.

    The new lake is written beside the old one and then takes its place by
    renaming.  The old files stay in a folder ``<root>.before-...``.  After a
    stop the old lake is still in place, or opening the store completes the switch.
    """
    spark = store.spark
    batch = store.next_batch(existing) - 1
    if batch < 1:
        return
    records = stored(newest_copies(rf.lake_lines_of(existing, store)), "compacted-records")
    fresh = rf.LakeStore(spark, f"{store.root}.new-{uuid.uuid4().hex}")
    tables = {r.table_name for r in records.select("table_name").distinct().collect()} | {ORDERS_TABLE, COMPLETIONS_TABLE}
    for table in sorted(tables, key=lambda name: name == ORDERS_TABLE):  # the orders file completes the batch
        rows = records.where(F.col("table_name") == table).withColumnRenamed("line_no", "old_line")
        numbered = assign_sequential_ids(rows, ["batch_id", "old_line", "value"], "line_no", start=1)
        header = spark.createDataFrame([(1, HEADER)], "line_no long, value string")
        write_lake_file(header.unionByName(numbered.select("line_no", "value")), fresh.file_path(batch, table))
    store.replace_with(fresh)


# ---------------------------------------------------------------- late rows

REPAIR_EXTRACT_SQL = lk.LAKE_RECORDS_SQL + """,
mo AS (SELECT max(ordered_at) AS m FROM valid_orders),
mc AS (SELECT max(completed_at) AS m FROM valid_completions)
SELECT (SELECT coalesce(max(CAST(regexp_extract(file_name, '^(\\d+)_', 1) AS BIGINT)), 0) + 1 FROM lake_lines) AS batch_id,
       'orders' AS table_name, o.order_id, o.user_id, o.product_id, o.ordered_at AS occurred_at, o.status
FROM order_rows o, mo WHERE o.ordered_at < mo.m AND o.order_id NOT IN (SELECT order_id FROM valid_orders)
UNION ALL
SELECT (SELECT coalesce(max(CAST(regexp_extract(file_name, '^(\\d+)_', 1) AS BIGINT)), 0) + 1 FROM lake_lines),
       'completed_orders', c.order_id, NULL, NULL, c.completed_at, c.status
FROM completion_rows c, mc WHERE c.completed_at < mc.m AND c.order_id NOT IN (SELECT order_id FROM valid_completions)
"""


def repair_extract(orders: DataFrame, completions: DataFrame, existing: DataFrame | None, store: rf.LakeStore,
                   warehouse: rf.Warehouse, emitted_at_ms: int) -> DataFrame:
    """Land the source rows that the time cursor skipped as one batch and bring the warehouse up to date.

    Returns the landed rows; a second run finds none and lands nothing.  A
    repair that stopped after landing its batch is finished by the next run.
    """
    if warehouse.exists():
        warehouse.finish(store)
    else:
        warehouse.rebuild(rf.lake_lines_of(existing, store))
    batch = store.next_batch(existing)
    missed = stored(rf.cursor_missed_rows(orders, completions, rf.lake_lines_of(existing, store)), "missed-rows")
    late = {table: rows.join(missed.where(F.col("table_name") == table).select("order_id"), "order_id", "left_semi")
            for table, rows in ((ORDERS_TABLE, orders), (COMPLETIONS_TABLE, completions))}
    if missed.count():
        store.write_batch(batch, rf.batch_file_lines(rf.export_envelope(late[ORDERS_TABLE], emitted_at_ms), batch, ORDERS_TABLE),
                          rf.batch_file_lines(rf.export_completion_envelope(late[COMPLETIONS_TABLE], emitted_at_ms), batch, COMPLETIONS_TABLE))
        warehouse.finish(store)
    head = [F.lit(batch).cast("long").alias("batch_id")]
    return late[ORDERS_TABLE].select(*head, F.lit(ORDERS_TABLE).alias("table_name"), "order_id", "user_id", "product_id",
                                     F.col("ordered_at").alias("occurred_at"), "status").unionByName(
        late[COMPLETIONS_TABLE].select(*head, F.lit(COMPLETIONS_TABLE).alias("table_name"), "order_id",
                                       F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("long").alias("product_id"),
                                       F.col("completed_at").alias("occurred_at"), "status"))


# ---------------------------------------------------------------- erasure

def _numbers_of(payload, key: str) -> Column:
    """All whole numbers that follow ``key`` in a payload, truncated payloads included; one cut off by the end doesn't count."""
    found = F.regexp_extract_all(payload, F.lit(rf'(?<!\\)"{key}"\s*:\s*(-?[0-9]+)\s*[,}}]'), F.lit(1))
    return F.transform(found, lambda number: number.try_cast("long"))


def _first_of_array(value) -> Column:
    """The first item of a message value that is one JSON array, if it is a whole number."""
    # The mark behind the value tells whether anything follows the array.
    items = F.from_json(F.concat(F.lit("["), value_text(value), F.lit(",true]")), "array<string>", {"allowSingleQuotes": "false"})
    whole = F.when((F.size(items) == 2) & (F.get(items, F.lit(1)) == "true"), F.get(items, F.lit(0)))
    return F.regexp_extract(whole, r"^\[(-?[0-9]+)[,\]]", 1).try_cast("long")


def erase_users(tables: dict[str, DataFrame], users: list[int], out: str) -> DataFrame:
    """Write six tables to ``out`` without the rows of the given users, and count what went and what stayed.

    ``tables`` are members, order_rows, order_requests, completion_rows,
    view_messages and lake_lines.  An order is a user's if its row or a valid
    lake record of it says so.  Its completions and all lake records that name
    it or the user go too, even invalid ones.  Lake headers stay.
    """
    listed = lambda column: F.coalesce(column.isin(users), F.lit(False))
    spark = tables["members"].sparkSession
    theirs = stored(tables["order_rows"].where(listed(F.col("user_id"))).select("order_id").unionByName(
        lk.clean_lake_orders(tables["lake_lines"]).where(listed(F.col("user_id"))).select("order_id")).distinct(), "erased-orders")
    record = lk.parse_lake_envelopes(tables["lake_lines"], with_value=True)
    payload = F.coalesce("payload", F.replace("value", F.lit('""'), F.lit('"')))
    named = stored(record.select("file_name", "line_no", F.exists(_numbers_of(payload, "user_id"), listed).alias("by_user"),
                                 F.explode_outer(F.array_distinct(_numbers_of(payload, "order_id"))).alias("order_id")), "named-ids")
    lines = named.where("by_user").select("file_name", "line_no").unionByName(
        named.join(theirs, "order_id", "left_semi").select("file_name", "line_no")).distinct()
    kept = {name: tables[name].where(~listed(F.col("user_id"))) for name in ("members", "order_rows", "order_requests")}
    kept["completion_rows"] = tables["completion_rows"].join(theirs, "order_id", "left_anti")
    kept["view_messages"] = tables["view_messages"].where(~listed(_first_of_array(F.col("value"))))
    kept["lake_lines"] = tables["lake_lines"].join(lines, ["file_name", "line_no"], "left_anti")
    counts = []
    for name, rows in kept.items():
        path = os.path.join(out, f"{name}.parquet")
        rows.select(*tables[name].columns).write.mode("overwrite").parquet(path)
        left = spark.read.schema(schemas.TABLES[name]).parquet(path).count()
        counts.append((name, tables[name].count() - left, left))
    return spark.createDataFrame(counts, "table_name string, erased long, kept long")
