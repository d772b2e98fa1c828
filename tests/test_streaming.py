"""Streaming jobs on file streams built by the tests, one file per micro-batch."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow import schemas
from orderflow.operators import partitioning
from orderflow.sources.messages import read_view_stream, starting_offsets_json
from orderflow.streaming import views as sv

T0 = dt.datetime(2026, 3, 1)


def _write_batches(spark, root, batches, schema):
    for i, rows in enumerate(batches):
        path = os.path.join(root, f"b{i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        t = time.time() - 10_000 + i
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (t, t))


def _pair_stream(spark, root):
    return (spark.readStream.schema(schemas.PAIR_EVENTS).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(root))


def _ev(i, sec, key="7", w=1):
    return (i, key, f"v{i}", w, T0 + dt.timedelta(seconds=sec))


# (second, key) per batch: 10 s windows, 20 s lateness; the sixth event is too late.
LATE_BATCHES = [[(1, "7"), (9, "7"), (10, "7"), (3, "8")], [(25, "7")], [(5, "7")], [(60, "8")], [(61, "8")],
                [(6, "7")]]


def _late_rows():
    out, i = [], 0
    for batch in LATE_BATCHES:
        rows = []
        for sec, key in batch:
            rows.append(_ev(i, sec, key))
            i += 1
        out.append(rows)
    return out


def _msg(topic, part, off, sec, value, arrival_sec=None):
    t = T0 + dt.timedelta(seconds=sec)
    a = T0 + dt.timedelta(seconds=arrival_sec if arrival_sec is not None else sec)
    return (topic, part, off, t, None, None if value is None else value.encode(), a)


def test_product_view_counts_per_batch(spark, scratch):
    schema = T.StructType(schemas.VIEW_MESSAGES.fields + [T.StructField("arrival", T.TimestampType())])
    batches = [[_msg("productview", 0, 1, 1, "[1, 42]"), _msg("productview", 0, 1, 1, "[1, 42]"),
                _msg("productview", 0, 2, 2, "[1, 42]"), _msg("productview", 1, 1, 3, "[2,7]")],
               [_msg("productview", 0, 3, 12, "[3, 42]")],
               [_msg("productview", 0, 4 + i, 21, v)
                for i, v in enumerate(["oops", "[1]", "[1, 2, 3]", '[1, "x"]', "[1, null]"])]
               + [_msg("productview", 0, 9, 22, None)]]
    src = os.path.join(scratch, "src")
    _write_batches(spark, src, batches, schema)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    sink, rej = os.path.join(scratch, "out"), os.path.join(scratch, "rej")
    sv.start_product_view_counts(stream, sink, os.path.join(scratch, "ck"), {"availableNow": True},
                                 arrival_col="arrival", quarantine=rej).awaitTermination()
    got = sorted((r.batch_start.second, r.product_id, r.view_count) for r in spark.read.parquet(sink).collect())
    assert got == [(0, 7, 1), (0, 42, 2), (10, 42, 1)]
    assert spark.read.parquet(rej).count() == 6


def test_live_batches_of_one_slot_have_keys_of_their_own(spark, scratch):
    src, sink = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    schema = T.StructType(schemas.VIEW_MESSAGES.fields + [T.StructField("arrival", T.TimestampType())])
    _write_batches(spark, src, [[_msg("productview", 0, i, i, "[1, 42]")] for i in range(4)], schema)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    sv.start_product_view_counts(stream, sink, os.path.join(scratch, "ck"), {"availableNow": True},
                                 serving={"format": "parquet", "path": sink}).awaitTermination()
    rows = spark.read.parquet(sink)
    assert rows.select("epoch", "product_id").distinct().count() == 4
    assert rows.agg(F.sum("view_count")).first()[0] == 4


def test_start_offsets_name_every_partition(spark):
    assert json.loads(starting_offsets_json("productview", {1: 7, 2: -1}, 4)) == {
        "productview": {"0": -2, "1": 7, "2": -1, "3": -2}}
    with pytest.raises(ValueError):
        starting_offsets_json("productview", {4: 0}, 4)
    with pytest.raises(ValueError):
        read_view_stream(spark, {"format": "parquet", "path": "unused"}, "productview", {0: 5})


def test_frequent_items_merge_bounds(spark):
    import random
    rnd = random.Random(7)
    items = [17] * 3000 + [5] * 400 + [rnd.randrange(1000, 4000) for _ in range(6600)]
    rnd.shuffle(items)
    counters = spark.createDataFrame([], "item bigint, est bigint")
    k = 50
    for chunk in range(0, len(items), 2500):
        part = spark.createDataFrame([(x,) for x in items[chunk:chunk + 2500]], "item bigint")
        inc = part.groupBy("item").agg(F.count(F.lit(1)).alias("est"))
        merged = sv.merge_frequent_items(counters, inc, k).collect()
        counters = spark.createDataFrame(merged, "item bigint, est bigint")
    est = {r.item: r.est for r in counters.collect()}
    n = len(items)
    assert len(est) <= k
    true = {17: 3000, 5: 400}
    for item, c in true.items():
        assert c - n / (k + 1) <= est.get(item, 0) <= c


def test_product_view_counts_restart_neither_loses_nor_repeats(spark, scratch):
    schema = T.StructType(schemas.VIEW_MESSAGES.fields + [T.StructField("arrival", T.TimestampType())])
    batches = [[_msg("productview", 0, i, 10 * b + 1, "[1, 42]") for i in range(b * 10, b * 10 + 3)]
               for b in range(3)]
    src = os.path.join(scratch, "src")
    _write_batches(spark, src, batches[:2], schema)

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        sv.start_product_view_counts(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                                     {"availableNow": True}, arrival_col="arrival").awaitTermination()

    run()
    _write_batches(spark, os.path.join(src, "later"), batches[2:], schema)
    run()
    run()
    got = spark.read.parquet(os.path.join(scratch, "out"))
    assert got.select("batch_id").distinct().count() == 3
    rows = sorted((int((r.batch_start - T0).total_seconds()), r.view_count) for r in got.collect())
    assert rows == [(0, 3), (10, 3), (20, 3)]


def test_running_totals_and_summary_survive_restarts(spark, scratch):
    schema = T.StructType(schemas.VIEW_MESSAGES.fields + [T.StructField("arrival", T.TimestampType())])
    products = [17, 17, 17, 5, 17, 9, 5, 17, 17, 3, 17, 5]
    batches = [[_msg("productview", 0, b * 100 + i, 10 * b + i, f"[{i}, {p}]")
                for i, p in enumerate(products)] for b in range(3)]
    batches[1].append(batches[1][0])  # a repeated delivery counts once
    src = os.path.join(scratch, "src")
    _write_batches(spark, src, batches[:2], schema)

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        sv.start_product_view_totals(stream, os.path.join(scratch, "totals"), os.path.join(scratch, "ck1"),
                                     {"availableNow": True}).awaitTermination()
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        sv.start_heavy_hitters(stream, os.path.join(scratch, "summary"), os.path.join(scratch, "ck2"),
                               {"availableNow": True}, k=2).awaitTermination()

    run()
    _write_batches(spark, os.path.join(src, "later"), batches[2:], schema)
    run()
    totals = {r.product_id: r.views for r in sv.read_latest(spark, os.path.join(scratch, "totals"),
                                                             ["product_id"]).collect()}
    assert totals == {17: 21, 5: 9, 9: 3, 3: 3}
    hitters = {r.product_id: r.views_estimate
               for r in sv.heavy_hitters(spark, os.path.join(scratch, "summary"), support=0.3, error=0.3).collect()}
    n = 36
    assert 17 in hitters and 21 - n / 3 <= hitters[17] <= 21


def test_order_view_log_through_a_configured_serving_format(spark, scratch):
    schema = T.StructType(schemas.VIEW_MESSAGES.fields + [T.StructField("arrival", T.TimestampType())])
    batches = [[_msg("orderview", 1, 5, 1, "[3, 700]"), _msg("orderview", 1, 6, 2, "[3,700]"),
                _msg("orderview", 1, 7, 3, "oops")]]
    src = os.path.join(scratch, "src")
    _write_batches(spark, src, batches, schema)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    out = os.path.join(scratch, "served")
    sv.start_order_view_log(stream, "unused", os.path.join(scratch, "ck"), {"availableNow": True},
                            serving={"format": "json", "path": out}).awaitTermination()
    rows = sorted((r["offset"], r["order_id"]) for r in spark.read.json(out).collect())
    assert rows == [(5, 700), (6, 700)]


def test_large_micro_batches_get_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PART", 10)
    src, sink = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    rows = [_msg("orderview", 0, i, i, "[1, 2]") for i in range(400)]
    schema = T.StructType(schemas.VIEW_MESSAGES.fields + [T.StructField("arrival", T.TimestampType())])
    _write_batches(spark, src, [rows + rows[:50]], schema)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    sv.start_order_view_log(stream, sink, os.path.join(scratch, "ck"), {"availableNow": True}).awaitTermination()
    logged = spark.read.parquet(sink)
    assert logged.count() == 400
    assert logged.select(F.input_file_name()).distinct().count() > 30
