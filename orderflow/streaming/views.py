"""Streaming jobs over the view-message topics.

Every job takes a streaming DataFrame with the Kafka source's columns (see
``orderflow.sources.messages.read_view_stream``), writes to a sink folder and
keeps its progress and state in a checkpoint folder, so a restarted query
neither loses nor repeats a micro-batch.  ``foreachBatch`` sinks write each
micro-batch to its own ``batch_id=<epoch>`` folder with overwrite, which makes
a retried epoch replace itself (foreachBatch is at-least-once).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.messages import (
    MESSAGE_KEY, ORDER_VIEW_TOPIC, PRODUCT_VIEW_TOPIC, decode_view_value, distinct_messages, value_text,
)

# The view jobs cut a micro-batch every 10 seconds of processing time.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _epoch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(epoch_id)}")


def _decoded(batch: DataFrame, topic: str) -> DataFrame:
    m = batch.where(F.col("topic") == topic)
    return m.withColumn("_v", decode_view_value(F.col("value")))


def write_serving(rows: DataFrame, sink: str, epoch_id: int, serving: dict | None = None) -> None:
    """Save one micro-batch's rows to the serving table.

    By default (no ``serving``) the rows go to ``sink/batch_id=<epoch>`` as
    Parquet, replacing what a failed attempt of the same epoch wrote.  With
    ``serving={"format": ..., **options}`` they are appended through that data
    source, e.g. ``org.apache.spark.sql.cassandra`` with ``keyspace`` and
    ``table``.  A retried epoch overwrites its own rows, and no others, in a
    table keyed by (epoch, product_id) for live counts, (epoch, batch_start,
    product_id) for replayed ones, or (partition, offset) for logs.
    """
    if not serving:
        rows.write.mode("overwrite").parquet(_epoch_path(sink, epoch_id))
        return
    options = {k: v for k, v in serving.items() if k != "format"}
    rows.write.format(serving["format"]).options(**options).mode("append").save()


def _write_rejects(batch: DataFrame, quarantine: str | None, epoch_id: int) -> None:
    if not quarantine:
        return
    bad = batch.where(decode_view_value(F.col("value")).isNull()).select(
        "topic", "partition", "offset", value_text(F.col("value")).alias("value_text"))
    bad.write.mode("overwrite").parquet(_epoch_path(quarantine, epoch_id))


def batch_clock(arrival_col: str | None) -> Column:
    """Start of a message's 10-second micro-batch.

    Live, that is the processing time of the batch.  A replay of a topic dump
    passes ``arrival_col``, the time each message reached the topic, so the
    replayed batches are those the live job would have cut.
    """
    t = F.col(arrival_col) if arrival_col else F.current_timestamp()
    return F.window(t, "10 seconds").start


def start_product_view_counts(stream: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None, arrival_col: str | None = None,
                              quarantine: str | None = None, serving: dict | None = None) -> StreamingQuery:
    """Views per product within each 10-second micro-batch, saved per batch.

    Counts restart every batch (no state is carried across batches).  Rows:
    batch_start, product_id, view_count, created_at (the processing time) and
    epoch, the number of the micro-batch: two of them can start in one slot.
    """
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = distinct_messages(batch).persist()
        v = _decoded(batch, PRODUCT_VIEW_TOPIC).where(F.col("_v").isNotNull())
        counts = (v.groupBy(batch_clock(arrival_col).alias("batch_start"),
                            F.col("_v.item_id").alias("product_id"))
                   .agg(F.count(F.lit(1)).alias("view_count"))
                   .withColumn("created_at", F.current_timestamp())
                   .withColumn("epoch", F.lit(epoch_id).cast("long")))
        write_serving(counts, sink, epoch_id, serving)
        _write_rejects(batch.where(F.col("topic") == PRODUCT_VIEW_TOPIC), quarantine, epoch_id)
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def start_order_view_log(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                         quarantine: str | None = None, serving: dict | None = None) -> StreamingQuery:
    """One row per valid order-status view: partition, offset, order_id, created_at."""
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = distinct_messages(batch).persist()
        v = _decoded(batch, ORDER_VIEW_TOPIC).where(F.col("_v").isNotNull())
        rows = v.select("partition", "offset", F.col("_v.item_id").alias("order_id"),
                        F.current_timestamp().alias("created_at"))
        write_serving(rows, sink, epoch_id, serving)
        _write_rejects(batch.where(F.col("topic") == ORDER_VIEW_TOPIC), quarantine, epoch_id)
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def _without_repeats(stream: DataFrame, repeats: bool) -> DataFrame:
    """Drop repeated deliveries, however late a message is.

    Every message key then stays in the state store.  Kafka never repeats an
    offset, so with ``repeats=False`` no state is kept.
    """
    return stream.dropDuplicates(MESSAGE_KEY) if repeats else stream


def start_product_view_totals(stream: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Running all-time views per product, kept in the state store across restarts.

    Each trigger writes the products whose total changed; ``read_latest`` gives
    the current totals.
    """
    views = _without_repeats(stream.where(F.col("topic") == PRODUCT_VIEW_TOPIC), repeats)
    totals = (views.withColumn("_v", decode_view_value(F.col("value"))).where(F.col("_v").isNotNull())
              .groupBy(F.col("_v.item_id").alias("product_id")).agg(F.count(F.lit(1)).alias("views")))

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(sink, epoch_id))

    return _start(totals.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, trigger)


def read_latest(spark, sink: str, keys: list[str]) -> DataFrame:
    """The last written row per key of an update-mode sink with ``batch_id`` folders."""
    df = spark.read.parquet(sink)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def start_tumbling_product_view_counts(stream: DataFrame, sink: str, checkpoint: str,
                                       trigger: dict | None = None, size: str = "10 seconds",
                                       lateness: str = "20 seconds") -> StreamingQuery:
    """Views per product per event-time window, accepting messages up to ``lateness`` late.

    Each window is written once, when the watermark passes its end (append
    mode into a file sink, which is exactly-once).
    """
    v = (stream.where(F.col("topic") == PRODUCT_VIEW_TOPIC)
               .withWatermark("timestamp", lateness)
               .dropDuplicatesWithinWatermark(MESSAGE_KEY)
               .withColumn("_v", decode_view_value(F.col("value"))).where(F.col("_v").isNotNull()))
    counts = (v.groupBy(F.window("timestamp", size).alias("w"), F.col("_v.item_id").alias("product_id"))
               .agg(F.count(F.lit(1)).alias("views"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "product_id", "views"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, trigger)


def start_views_from_offsets(stream: DataFrame, sink: str, checkpoint: str, topic: str,
                             offsets: dict[int, int] | None = None, latest: dict[int, int] | None = None,
                             trigger: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Messages of ``topic`` from a start offset per partition, value as text.

    With Kafka the start offsets go to the source (``read_view_stream``);
    on a replayed dump they are applied here: ``offsets`` maps a partition to
    its first offset (-2 earliest, -1 latest), and ``latest`` gives the last
    offset present at start for partitions that start at the latest.
    """
    s = stream.where(F.col("topic") == topic)
    cond = F.lit(True)
    for p, start in (offsets or {}).items():
        if start == -2:
            continue
        first = (latest or {}).get(p, -1) + 1 if start == -1 else start
        cond = cond & ~((F.col("partition") == p) & (F.col("offset") < first))
    rows = (_without_repeats(s.where(cond), repeats)
             .select("partition", "offset", "timestamp", value_text(F.col("value")).alias("value")))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- heavy hitters

# Counters kept by the frequent-items summary; its error is at most n / (k + 1).
HEAVY_HITTER_COUNTERS = 1000


def merge_frequent_items(counters: DataFrame, increments: DataFrame, k: int) -> DataFrame:
    """Merge per-item increments into a Misra-Gries summary of at most ``k`` counters.

    Counters are summed; if more than k remain, the (k+1)-th largest value is
    subtracted from all and only positive ones are kept.  Each estimate stays
    within n / (k + 1) below the true count and never above it.  The (k+1)-th
    value comes from a distributed top-(k+1), so no step gathers all items.
    """
    summed = counters.unionByName(increments).groupBy("item").agg(F.sum("est").alias("est"))
    top = summed.orderBy(F.desc("est")).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("est").alias("cut")).first()
    if top is None or top["n"] <= k:
        return summed.where(F.col("est") > 0)
    cut = top["cut"]
    return summed.where(F.col("est") > F.lit(cut)).select("item", (F.col("est") - F.lit(cut)).alias("est"))


def start_heavy_hitters(stream: DataFrame, state_dir: str, checkpoint: str, trigger: dict | None = None,
                        k: int = HEAVY_HITTER_COUNTERS) -> StreamingQuery:
    """Products' view counts in a bounded-memory summary, updated each trigger.

    The summary of epoch e is stored in ``state_dir/epoch=e`` (items with
    estimates and the exact total); each trigger merges its batch into the
    newest summary of an earlier epoch, so a retried or restarted epoch
    recomputes the same summary.
    """
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        v = (distinct_messages(batch).where(F.col("topic") == PRODUCT_VIEW_TOPIC)
                  .withColumn("_v", decode_view_value(F.col("value"))).where(F.col("_v").isNotNull()))
        inc = v.groupBy(F.col("_v.item_id").alias("item")).agg(F.count(F.lit(1)).alias("est")).persist()
        prev_epoch = _latest_epoch(spark, state_dir, before=epoch_id)
        if prev_epoch is None:
            counters = spark.createDataFrame([], "item bigint, est bigint")
            total = 0
        else:
            prev = spark.read.parquet(os.path.join(state_dir, f"epoch={prev_epoch}"))
            counters = prev.where(F.col("item").isNotNull()).select("item", "est")
            total = prev.where(F.col("item").isNull()).first()["est"]
        batch_total = inc.agg(F.sum("est")).first()[0] or 0
        merged = merge_frequent_items(counters, inc, k)
        out = merged.unionByName(spark.createDataFrame([(None, int(total + batch_total))], "item bigint, est bigint"))
        out.write.mode("overwrite").parquet(os.path.join(state_dir, f"epoch={int(epoch_id)}"))
        inc.unpersist()

    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def _latest_epoch(spark, state_dir: str, before: int | None = None) -> int | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    epochs = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            e = int(name.split("=", 1)[1])
            if before is None or e < before:
                epochs.append(e)
    return max(epochs) if epochs else None


def heavy_hitters(spark, state_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products with at least ``support`` of all views, from the newest summary.

    A product is reported when its estimate reaches (support - error) * n, so
    every product at ``support`` appears and none below ``support - error``.
    """
    e = _latest_epoch(spark, state_dir)
    if e is None:
        return spark.createDataFrame([], "product_id bigint, views_estimate bigint")
    s = spark.read.parquet(os.path.join(state_dir, f"epoch={e}"))
    n = s.where(F.col("item").isNull()).first()["est"]
    return (s.where(F.col("item").isNotNull() & (F.col("est") >= F.lit((support - error) * n)))
             .select(F.col("item").alias("product_id"), F.col("est").cast("long").alias("views_estimate")))
