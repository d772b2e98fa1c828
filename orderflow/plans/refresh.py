"""Incremental extraction, lake landing and warehouse refresh.

One refresh cycle is: extract the source rows not yet landed (by a time
cursor), land them as the next numbered lake batch for both tables, rebuild
the two warehouse tables from the whole lake and refresh their SQL tables.
The steps run in sequence and any error stops the cycle.

The lake's state is its own content: the cursor, the next batch number and
what has been landed are all derived from the landed records, so a stopped
run resumes where the lake stands and a retried batch overwrites itself.
"""

from __future__ import annotations

import os
import uuid
from itertools import chain, islice, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.envelope import (
    COMPLETIONS_TABLE, HEADER, ORDERS_TABLE, completion_payload_json, order_payload_json,
    record_line, record_uuid,
)
from orderflow.operators.keys import assign_sequential_ids
from orderflow.plans import lake as lk
from orderflow.session import stored, work_dir
from orderflow.sources.lake_files import landed_files, read_lines, read_numbered_lines, write_lake_file

# Width of one extraction slice when catching up.
SLICE_HOURS = 12


# ---------------------------------------------------------------- lake store

class LakeStore:
    """A writable, append-only lake of numbered batches of text files.

    Batch n has the files ``orders/<n>_orders.csv`` and
    ``completed_orders/<n>_completed_orders.csv`` under ``root``.  The orders
    file is written last.  A batch without it isn't there for readers, so a
    stopped run takes the same number again and replaces what it left.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        if not _exists(spark, root) and _exists(spark, self._ready):
            _rename(spark, self._ready, root)  # a replacement that stopped half-way

    @property
    def _ready(self) -> str:
        return f"{self.root}.ready"

    def replace_with(self, fresh: LakeStore) -> None:
        """Put the complete lake ``fresh`` in this one's place; the old files stay beside it."""
        aside = f"{self.root}.before-{uuid.uuid4().hex}"
        if _exists(self.spark, self._ready):
            _rename(self.spark, self._ready, f"{aside}-unused")  # prepared by a run that stopped before the switch
        _rename(self.spark, fresh.root, self._ready)
        if _exists(self.spark, self.root):
            _rename(self.spark, self.root, aside)
        _rename(self.spark, self._ready, self.root)

    def file_path(self, batch_id: int, table: str) -> str:
        return os.path.join(self.root, table, f"{int(batch_id)}_{table}.csv")

    def write_batch(self, batch_id: int, orders: DataFrame, completions: DataFrame | None = None) -> None:
        """Write (or rewrite) the files of one batch from their numbered lines."""
        if completions is not None:
            write_lake_file(completions, self.file_path(batch_id, COMPLETIONS_TABLE))
        write_lake_file(orders, self.file_path(batch_id, ORDERS_TABLE))

    def files(self) -> dict[int, list[str]]:
        """The files of each complete batch."""
        files: dict[int, list[str]] = {}
        for table, name in landed_files(self.spark, self.root):
            files.setdefault(int(name.split("_")[0]), []).append(os.path.join(self.root, table, name))
        return {n: paths for n, paths in files.items() if self.file_path(n, ORDERS_TABLE) in paths}

    def lines(self) -> DataFrame:
        """All landed lines (file_name, line_no, value); empty before the first batch."""
        return self._read([path for paths in self.files().values() for path in paths])

    def has_batch(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` was landed completely."""
        return _exists(self.spark, os.path.join(self.file_path(batch_id, ORDERS_TABLE), "_SUCCESS"))

    def has_records(self, batch_id: int, table: str) -> bool:
        """Whether a landed file is longer than its header."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.file_path(batch_id, table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getContentSummary(path).getLength() > len(HEADER) + 1

    def batch_lines(self, batch_id: int, numbered: bool = True) -> DataFrame:
        """The lines of one landed batch.  Without ``numbered`` line_no is null, which saves counting the lines."""
        return self._read(self.files().get(batch_id, []), numbered)

    def _read(self, paths: list[str], numbered: bool = True) -> DataFrame:
        read = read_numbered_lines if numbered else read_lines
        return read(self.spark, paths) if paths else self.spark.createDataFrame([], schemas.LAKE_LINES)

    def next_batch(self, existing: DataFrame | None) -> int:
        """One more than the largest batch number of any lake file, here or in ``existing``."""
        before = 1 if existing is None else _scalar(lk.next_batch_id(existing.select("file_name")))
        return max(before, max(self.files(), default=0) + 1)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _rename(spark: SparkSession, path: str, to: str) -> None:
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not rename {path} to {to}")


def lake_lines_of(existing: DataFrame | None, store: LakeStore) -> DataFrame:
    """The lake as one frame of lines: lines landed before (if any) plus the store's."""
    landed = store.lines()
    return landed if existing is None else existing.select("file_name", "line_no", "value").unionByName(landed)


# ---------------------------------------------------------------- extraction

def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def _incremental(source: DataFrame, cursor: str, landed: DataFrame, landed_cursor: str,
                 until=None) -> DataFrame:
    """Rows of ``source`` after the landed cursor, or at it but not yet landed.

    The cursor maximum is read first and applied as a literal, so the filter
    reaches the Parquet scan; the ids landed exactly at the maximum (a small
    set) are removed with an anti join that adaptive execution broadcasts.
    """
    m = _scalar(landed.agg(F.max(landed_cursor)))
    rows = source.where(F.col(cursor).isNotNull())
    if until is not None:
        rows = rows.where(F.col(cursor) < F.lit(until))
    if m is None:
        return rows
    after = rows.where(F.col(cursor) > F.lit(m))
    at = rows.where(F.col(cursor) == F.lit(m))
    landed_at = landed.where(F.col(landed_cursor) == F.lit(m)).select("order_id").distinct()
    return after.unionByName(at.join(landed_at, "order_id", "left_anti"))


EXTRACT_NEW_ORDERS_SQL = lk.LAKE_RECORDS_SQL + """,
m AS (SELECT max(ordered_at) AS m FROM valid_orders)
SELECT o.order_id, o.user_id, o.product_id, o.ordered_at, o.status FROM order_rows o, m
WHERE o.ordered_at IS NOT NULL
  AND (m.m IS NULL OR o.ordered_at > m.m
       OR (o.ordered_at = m.m AND o.order_id NOT IN (SELECT order_id FROM valid_orders WHERE ordered_at = m.m)))
"""


def extract_new_orders(orders: DataFrame, lake_lines: DataFrame, until=None) -> DataFrame:
    """Source order rows not yet landed, by the cursor ordered_at; optionally only before ``until``."""
    landed = lk.valid_order_records(lake_lines).select("order_id", "ordered_at")
    return _incremental(orders.select("order_id", "user_id", "product_id", "ordered_at", "status"),
                        "ordered_at", landed, "ordered_at", until)


EXTRACT_NEW_COMPLETIONS_SQL = lk.LAKE_RECORDS_SQL + """,
m AS (SELECT max(completed_at) AS m FROM valid_completions)
SELECT c.order_id, c.completed_at, c.status FROM completion_rows c, m
WHERE c.completed_at IS NOT NULL
  AND (m.m IS NULL OR c.completed_at > m.m
       OR (c.completed_at = m.m AND c.order_id NOT IN
           (SELECT order_id FROM valid_completions WHERE completed_at = m.m)))
"""


def extract_new_completions(completions: DataFrame, lake_lines: DataFrame, until=None) -> DataFrame:
    """Completion rows not yet landed, by the cursor completed_at."""
    landed = lk.valid_completion_records(lake_lines).select("order_id", "completed_at")
    return _incremental(completions.select("order_id", "completed_at", "status"),
                        "completed_at", landed, "completed_at", until)


CURSOR_MISSED_ROWS_SQL = lk.LAKE_RECORDS_SQL + """,
mo AS (SELECT max(ordered_at) AS m FROM valid_orders),
mc AS (SELECT max(completed_at) AS m FROM valid_completions)
SELECT 'orders' AS table_name, o.order_id, o.ordered_at AS cursor_at FROM order_rows o, mo
WHERE o.ordered_at IS NOT NULL AND o.ordered_at < mo.m
  AND NOT EXISTS (SELECT 1 FROM valid_orders v WHERE v.order_id = o.order_id)
UNION ALL
SELECT 'completed_orders', c.order_id, c.completed_at FROM completion_rows c, mc
WHERE c.completed_at IS NOT NULL AND c.completed_at < mc.m
  AND NOT EXISTS (SELECT 1 FROM valid_completions v WHERE v.order_id = c.order_id)
"""


def cursor_missed_rows(orders: DataFrame, completions: DataFrame, lake_lines: DataFrame) -> DataFrame:
    """Source rows the time cursor can no longer extract: committed late, never landed.

    A row whose cursor time is before the landed maximum but whose id
    has no valid landed record was committed after the batch that covered its
    time.  Incremental extraction skips it for good; this lists what a repair
    extract has to land.  Columns: table_name, order_id, cursor_at.
    """
    records = stored(lk.lake_records(lake_lines).where(F.col("problem").isNull())
                     .select("table_name", "order_id", "ordered_at", "completed_at"), "landed-rows")
    parts = []
    for table, src, cursor in [(ORDERS_TABLE, orders, "ordered_at"), (COMPLETIONS_TABLE, completions, "completed_at")]:
        landed = records.where(F.col("table_name") == table)
        m = _scalar(landed.agg(F.max(cursor)))
        rows = src.where(F.col(cursor).isNotNull())
        rows = rows.where(F.col(cursor) < F.lit(m)) if m is not None else rows.where(F.lit(False))
        missed = rows.join(landed.select("order_id").distinct(), "order_id", "left_anti")
        parts.append(missed.select(F.lit(table).alias("table_name"), "order_id", F.col(cursor).alias("cursor_at")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- envelopes and landing

def export_envelope(orders: DataFrame, emitted_at_ms: int) -> DataFrame:
    """Order rows wrapped as extraction records: record_id, emitted_at and JSON payload."""
    e = F.lit(int(emitted_at_ms)).cast("long")
    return orders.select(
        record_uuid(F.lit(ORDERS_TABLE), e, F.col("order_id")).alias("record_id"),
        e.alias("emitted_at"),
        order_payload_json(F.col("order_id"), F.col("user_id"), F.col("product_id"),
                           F.col("ordered_at"), F.col("status")).alias("payload"))


def export_completion_envelope(completions: DataFrame, emitted_at_ms: int) -> DataFrame:
    """Completion rows wrapped as extraction records."""
    e = F.lit(int(emitted_at_ms)).cast("long")
    return completions.select(
        record_uuid(F.lit(COMPLETIONS_TABLE), e, F.col("order_id")).alias("record_id"),
        e.alias("emitted_at"),
        completion_payload_json(F.col("order_id"), F.col("completed_at"), F.col("status")).alias("payload"))


def batch_file_lines(envelopes: DataFrame, batch_id: int, table: str) -> DataFrame:
    """The lines of file ``<batch_id>_<table>.csv``: the header, then one line per record.

    Record lines are numbered 2.. by record id without gathering the file in one task.
    """
    spark = envelopes.sparkSession
    file_name = f"{int(batch_id)}_{table}.csv"
    header = spark.createDataFrame([(file_name, 1, HEADER)], schemas.LAKE_LINES)
    recs = envelopes.select(record_line(F.col("record_id"), F.col("emitted_at"), F.col("payload")).alias("value"),
                            "record_id")
    numbered = assign_sequential_ids(recs, ["record_id", "value"], "line_no", start=1)
    body = numbered.select(F.lit(file_name).alias("file_name"), "line_no", "value")
    return header.unionByName(body)


def land_next_batch(orders: DataFrame, lake_lines: DataFrame, emitted_at_ms: int) -> tuple[int, DataFrame]:
    """The next batch number and the lines of its new orders file (not yet written)."""
    n = _scalar(lk.next_batch_id(lake_lines))
    new_rows = extract_new_orders(orders, lake_lines)
    return n, batch_file_lines(export_envelope(new_rows, emitted_at_ms), n, ORDERS_TABLE)


# ---------------------------------------------------------------- warehouse

def parsed_rows(lake_lines: DataFrame, tables: tuple[str, ...] = (ORDERS_TABLE, COMPLETIONS_TABLE)) -> DataFrame:
    """Typed rows of all records; only invalid ones keep their file, line and text."""
    records = lk.lake_records(lake_lines, tables=tables)
    invalid = F.col("problem").isNotNull()
    return records.select("table_name", "batch_id", "order_id", "user_id", "product_id", "ordered_at", "completed_at",
                          "problem", *(F.when(invalid, F.col(c)).alias(c) for c in ("file_name", "line_no", "value")))


class Warehouse:
    """The two warehouse tables, stored as Parquet and registered for SQL.

    Each table keeps one folder per lake batch (``batch_id=<n>``) and is read
    recursively, so its columns are exactly the typed warehouse columns.
    Lake batches never change once landed, so after a full build a refresh
    only writes the new batch's folder; rewriting a batch's folder makes a
    retried batch replace itself.  File sizes follow the data.
    """

    def __init__(self, spark: SparkSession, root: str,
                 orders_table: str = "warehouse_orders", completions_table: str = "warehouse_completed_orders"):
        self.spark = spark
        self.root = root
        self.orders_table = orders_table
        self.completions_table = completions_table

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def has_table(self, name: str) -> bool:
        """Whether table ``name`` was built from the whole lake."""
        return _exists(self.spark, os.path.join(self.path(name), "_built"))

    def exists(self) -> bool:
        return self.has_table(self.orders_table) and self.has_table(self.completions_table)

    def holds(self, batch_id: int) -> bool:
        """Whether both tables have finished writing batch ``batch_id``."""
        return all(_exists(self.spark, os.path.join(self.path(n), f"batch_id={int(batch_id)}", "_SUCCESS"))
                   for n in (self.orders_table, self.completions_table))

    def _register(self, name: str, schema) -> None:
        # Re-creating the external table points its name at this warehouse's folder
        # and clears cached file listings.  Dropping it keeps its files.
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is not an external table; choose another name for the warehouse table")
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=self.path(name), source="parquet", schema=schema,
                                       recursiveFileLookup="true")

    def _write_batches(self, name: str, rows: DataFrame, schema, batch_id: int | None) -> None:
        cols = schema.fieldNames()
        if batch_id is None:
            (rows.select(*cols, "batch_id").hint("rebalance", "batch_id").write.mode("overwrite")
                 .partitionBy("batch_id").parquet(self.path(name)))
            self.spark.createDataFrame([(1,)], "built int").write.mode("overwrite").parquet(
                os.path.join(self.path(name), "_built"))
        else:
            (rows.select(*cols).hint("rebalance").write.mode("overwrite")
                 .parquet(os.path.join(self.path(name), f"batch_id={int(batch_id)}")))
        self._register(name, schema)

    def rebuild(self, lake_lines: DataFrame, quarantine: str | None = None, batch_id: int | None = None,
                tables: tuple[str, ...] = (ORDERS_TABLE, COMPLETIONS_TABLE)) -> None:
        """Build ``tables`` from ``lake_lines``: the whole lake, or only batch ``batch_id``.

        The lines are parsed once, into typed rows that all outputs read.
        Invalid records go to ``quarantine`` (per batch) when a folder is given.
        """
        records = parsed_rows(lake_lines, tables).persist()
        valid = records.where(F.col("problem").isNull())
        for table, name, schema in ((ORDERS_TABLE, self.orders_table, schemas.WAREHOUSE_ORDERS),
                                    (COMPLETIONS_TABLE, self.completions_table, schemas.WAREHOUSE_COMPLETIONS)):
            if table in tables:
                self._write_batches(name, valid.where(F.col("table_name") == table), schema, batch_id)
        if quarantine:
            target = quarantine if batch_id is None else os.path.join(quarantine, f"batch_id={int(batch_id)}")
            lk.lake_rejects(records).hint("rebalance").write.mode("overwrite").parquet(target)
        records.unpersist()

    def finish(self, store: LakeStore) -> None:
        """Write the store's last batch if the tables don't hold it yet."""
        last = max(store.files(), default=0)
        if last and not self.holds(last):
            self.rebuild(store.batch_lines(last, numbered=False), batch_id=last)

    def orders(self) -> DataFrame:
        return self.spark.table(self.orders_table)

    def completions(self) -> DataFrame:
        return self.spark.table(self.completions_table)


def refresh_cycle(orders: DataFrame, completions: DataFrame, existing_lines: DataFrame | None,
                  store: LakeStore, warehouse: Warehouse, emitted_at_ms: int) -> dict:
    """Run one extract, land and rebuild cycle; return what was landed.

    The warehouse is built from the whole lake once; after that the landed
    cursor is read from the typed warehouse tables and only the new batch is
    parsed and written.  A cycle that stopped after landing its batch is
    finished first, so its rows are not extracted again.
    """
    batch = _prepare(existing_lines, store, warehouse)
    new_orders, new_done = _unlanded(orders, completions, warehouse)
    return _land(new_orders, new_done, store, warehouse, emitted_at_ms, batch)


def _prepare(existing_lines: DataFrame | None, store: LakeStore, warehouse: Warehouse) -> int:
    """Build the warehouse or finish its last batch, as needed; return the next batch number."""
    built = warehouse.exists()
    if not built:
        warehouse.rebuild(lake_lines_of(existing_lines, store))
    batch = store.next_batch(existing_lines)
    if built and store.has_batch(batch - 1) and not warehouse.holds(batch - 1):
        warehouse.rebuild(store.batch_lines(batch - 1, numbered=False), batch_id=batch - 1)
    return batch


def _unlanded(orders: DataFrame, completions: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Orders and completions after the cursors of the warehouse tables."""
    return (_incremental(orders.select("order_id", "user_id", "product_id", "ordered_at", "status"),
                         "ordered_at", warehouse.orders(), "ordered_at"),
            _incremental(completions.select("order_id", "completed_at", "status"),
                         "completed_at", warehouse.completions(), "completed_at"))


def _land(new_orders: DataFrame | None, new_done: DataFrame | None, store: LakeStore, warehouse: Warehouse,
          emitted_at_ms: int, batch: int) -> dict:
    """Land rows (None: no rows) as lake batch ``batch`` and add it to the warehouse."""
    store.write_batch(batch, _file_lines(store.spark, new_orders, export_envelope, emitted_at_ms),
                      _file_lines(store.spark, new_done, export_completion_envelope, emitted_at_ms))
    warehouse.rebuild(store.batch_lines(batch, numbered=False), batch_id=batch)
    return {"batch_id": batch, "orders_landed": store.has_records(batch, ORDERS_TABLE),
            "completions_landed": store.has_records(batch, COMPLETIONS_TABLE)}


def _file_lines(spark: SparkSession, rows: DataFrame | None, export, emitted_at_ms: int) -> DataFrame:
    """The lines of a new lake file.  Record ids begin the record lines, so sorting by text sorts by id."""
    header = spark.createDataFrame([(1, HEADER)], "line_no int, value string")
    if rows is None:
        return header.coalesce(1)
    line = record_line(F.col("record_id"), F.col("emitted_at"), F.col("payload"))
    return header.unionByName(export(rows, emitted_at_ms).select(F.lit(2).alias("line_no"), line.alias("value")))


def _slice(cursor: str, hours: int):
    """Number of the ``hours``-wide slice, aligned to UTC midnight, that a row falls in."""
    return F.floor(F.unix_seconds(cursor) / (hours * 3600))


def _by_slice(rows: DataFrame, cursor: str, hours: int) -> list[DataFrame]:
    """``rows`` cut into slices, in order.  They are stored by slice, so that reading one doesn't read the others."""
    path = work_dir(rows.sparkSession, f"slices-{cursor}")
    schema = rows.schema
    (rows.withColumn("slice", _slice(cursor, hours)).hint("rebalance", "slice")
         .write.partitionBy("slice").parquet(path))
    if not rows.sparkSession.read.schema(schema).parquet(path).take(1):
        return []
    slices = sorted(r[0] for r in rows.sparkSession.read.parquet(path).select("slice").distinct().collect())
    return [rows.sparkSession.read.schema(schema).parquet(os.path.join(path, f"slice={n}")) for n in slices]


REFRESH_WAREHOUSE_SQL = EXTRACT_NEW_ORDERS_SQL.replace(
    "SELECT o.order_id, o.user_id, o.product_id, o.ordered_at, o.status FROM order_rows o, m",
    "SELECT order_id, user_id, product_id, ordered_at FROM valid_orders UNION ALL "
    "SELECT o.order_id, o.user_id, o.product_id, o.ordered_at FROM order_rows o, m")


def refresh_warehouse(orders: DataFrame, completions: DataFrame, existing_lines: DataFrame | None,
                      store: LakeStore, warehouse: Warehouse, emitted_at_ms: int) -> DataFrame:
    """One refresh cycle; returns the warehouse orders table after it."""
    refresh_cycle(orders, completions, existing_lines, store, warehouse, emitted_at_ms)
    return warehouse.orders()


def catch_up_refresh(orders: DataFrame, completions: DataFrame, existing_lines: DataFrame | None,
                     store: LakeStore, warehouse: Warehouse, emitted_at_ms: int,
                     slice_hours: int = SLICE_HOURS, max_cycles: int | None = None) -> DataFrame:
    """Refresh cycles of one time slice each until nothing is left to land.

    What is left to land is read from the sources once and kept by slice, so a
    cycle costs as much as its own rows.  The last cycle finds nothing and
    lands header-only files.  The state is the lake itself: calling this again
    after a stop resumes from the last landed batch.  ``max_cycles`` bounds one call.
    """
    batch = _prepare(existing_lines, store, warehouse)
    new_orders, new_done = _unlanded(orders, completions, warehouse)
    slices = zip_longest(_by_slice(new_orders, "ordered_at", slice_hours), _by_slice(new_done, "completed_at", slice_hours))
    for cycle, (some_orders, some_done) in enumerate(islice(chain(slices, [(None, None)]), max_cycles)):
        _land(some_orders, some_done, store, warehouse, emitted_at_ms + cycle, batch + cycle)
    return warehouse.orders()


# ---------------------------------------------------------------- order state

STATE_COLUMNS = ["order_id", "user_id", "product_id", "ordered_at", "rec_emitted_at", "rec_batch_id",
                 "rec_line_no", "completed_at"]


def order_state_updates(lake_lines: DataFrame) -> DataFrame:
    """Per order id, the latest order record and the earliest completion of ``lake_lines``."""
    o = lk.valid_order_records(lake_lines).select(
        "order_id", F.struct(F.col("emitted_at").alias("e"), F.col("batch_id").alias("b"),
                             F.col("line_no").alias("l")).alias("_k"),
        F.struct("user_id", "product_id", "ordered_at").alias("_v"))
    latest = o.groupBy("order_id").agg(F.max_by("_v", "_k").alias("_v"), F.max("_k").alias("_k"))
    c = (lk.valid_completion_records(lake_lines).groupBy("order_id")
         .agg(F.min("completed_at").alias("completed_at")))
    j = latest.join(c, "order_id", "full_outer")
    return j.select("order_id", F.col("_v.user_id").alias("user_id"), F.col("_v.product_id").alias("product_id"),
                    F.col("_v.ordered_at").alias("ordered_at"), F.col("_k.e").alias("rec_emitted_at"),
                    F.col("_k.b").alias("rec_batch_id"), F.col("_k.l").alias("rec_line_no"), "completed_at")


def merge_order_state(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``state`` by order_id; merging the same updates twice changes nothing.

    The record with the latest (emit time, batch, line) wins; the earliest
    completion is kept.  Completions of orders not seen yet are kept in the
    state, so an order landed after its completion still gets it.
    """
    both = updates if state is None else state.select(*STATE_COLUMNS).unionByName(updates.select(*STATE_COLUMNS))
    k = F.struct(F.col("rec_emitted_at").alias("e"), F.col("rec_batch_id").alias("b"),
                 F.col("rec_line_no").alias("l"))
    v = F.struct("user_id", "product_id", "ordered_at", "rec_emitted_at", "rec_batch_id", "rec_line_no")
    merged = (both.select("order_id", F.when(F.col("rec_emitted_at").isNotNull() | F.col("rec_batch_id").isNotNull(),
                                             k).alias("_k"), v.alias("_v"), "completed_at")
                  .groupBy("order_id")
                  .agg(F.max_by("_v", "_k").alias("_v"), F.min("completed_at").alias("completed_at")))
    return merged.select("order_id", "_v.*", "completed_at")


class OrderStateStore:
    """The keyed order-state table, partitioned by ranges of ``order_id``.

    New orders have new ids and completions mostly follow soon, so a batch
    touches few partitions.  A merge reads and rewrites only these; Spark swaps
    them in when the whole write has succeeded.  Merging a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, ids_per_partition: int = 10_000_000):
        self.spark = spark
        self.root = root
        self.ids_per_partition = ids_per_partition

    def table(self) -> DataFrame | None:
        """The state of all orders, or None before the first merge."""
        return self.spark.read.parquet(self.root) if _exists(self.spark, os.path.join(self.root, "_SUCCESS")) else None

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` by order id and return the state table."""
        id_range = F.floor(F.col("order_id") / self.ids_per_partition).alias("id_range")
        updates = stored(updates.select("*", id_range), "state-updates")
        touched = [r.id_range for r in updates.select("id_range").distinct().collect()]
        state = self.table()
        merged = merge_order_state(None if state is None else state.where(F.col("id_range").isin(touched)), updates)
        # Kept apart from the table, which must not be read while it is overwritten.
        merged = stored(merged.select("*", id_range), "merged-state")
        (merged.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("id_range").parquet(self.root))
        return self.spark.read.parquet(self.root)


def order_state_view(state: DataFrame) -> DataFrame:
    """The published state: one row per order that has an order record."""
    return (state.where(F.col("rec_batch_id").isNotNull())
                 .select("order_id", "user_id", "product_id", "ordered_at", "completed_at",
                         F.col("completed_at").isNotNull().alias("is_completed")))


MERGE_ORDER_STATE_SQL = lk.LAKE_RECORDS_SQL + """,
latest AS (
  SELECT order_id, arg_max(struct_pack(user_id := user_id, product_id := product_id, ordered_at := ordered_at),
                           struct_pack(e := emitted_at, b := batch_id, l := line_no)) AS v
  FROM valid_orders GROUP BY order_id),
done AS (SELECT order_id, min(completed_at) AS completed_at FROM valid_completions GROUP BY order_id)
SELECT l.order_id, l.v.user_id AS user_id, l.v.product_id AS product_id, l.v.ordered_at AS ordered_at,
       d.completed_at, d.completed_at IS NOT NULL AS is_completed
FROM latest l LEFT JOIN done d ON d.order_id = l.order_id
"""
