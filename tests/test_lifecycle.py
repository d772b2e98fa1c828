"""Laws of the order lifecycle and the lake refresh, on small built tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.envelope import HEADER
from orderflow.functions.messages import decode_view_value
from orderflow.operators import orders as ops
from orderflow.plans import jobs
from orderflow.plans import lake as lk
from orderflow.plans import refresh as rf

D = dt.datetime(2026, 3, 1)


def test_view_values_are_strict(spark):
    # Deliberately malformed values, made up for this test.
    good, bad = [b"[1, 2]", b" [-1,2]\n"], [b"[1, 2] [3,4]", b"[1,2] x]", b"['1','2']", b"[1,\xff2]", b"[01,2]", b"[1,2,3]", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value binary")
    decoded = [r[0] for r in rows.select(decode_view_value(F.col("value"))).collect()]
    assert [tuple(d) for d in decoded[:2]] == [(1, 2), (-1, 2)] and decoded[2:] == [None] * len(bad)


def _orders(spark):
    rows = [(1, 10, 100, D, "0"), (2, 10, 101, D + dt.timedelta(hours=1), "1"),
            (3, 11, 999, D + dt.timedelta(hours=13), "0"), (4, 12, 100, None, None),
            (5, 99, 100, D + dt.timedelta(days=1), ""), (6, 10, 100, D + dt.timedelta(days=1, hours=13), "0")]
    return spark.createDataFrame(rows, schemas.ORDERS)


def _completions(spark):
    rows = [(2, D + dt.timedelta(hours=2), "1"), (3, D + dt.timedelta(hours=12), "1"),
            (77, D + dt.timedelta(hours=3), None), (5, None, "0")]
    return spark.createDataFrame(rows, schemas.COMPLETIONS)


def test_pending_and_completed_split_orders(spark):
    o, c = _orders(spark), _completions(spark)
    pending = {r.order_id for r in ops.pending_orders(o, c).collect()}
    done = {r.order_id for r in o.join(c.select("order_id"), "order_id", "left_semi").collect()}
    assert pending & done == set() and pending | done == {r.order_id for r in o.collect()}
    assert [r.order_id for r in ops.completion_orphans(c, o).collect()] == [77]


def test_complete_pending_twice_adds_nothing(spark):
    o, c = _orders(spark), _completions(spark)
    now = dt.datetime(2026, 4, 1)
    first = ops.complete_pending_orders(o, c, now)
    assert {r.order_id for r in first.collect()} == {1, 4, 6}
    assert all(r.status == "1" and r.completed_at == now for r in first.collect())
    after = c.unionByName(first)
    assert ops.complete_pending_orders(o, after, now).count() == 0


def test_append_orders_checks_numbers_and_skips_taken(spark):
    members = spark.createDataFrame([(10, "a", None), (11, "b", None)], schemas.MEMBERS)
    products = spark.createDataFrame([(100, "x", "n"), (101, "x", None)], schemas.PRODUCTS)
    reqs = spark.createDataFrame([
        (1, 10, 100, D + dt.timedelta(hours=5)), (1, 10, 100, D + dt.timedelta(hours=5)),
        (2, 11, 101, None), (3, None, 100, D), (4, 10, None, D), (5, 55, 100, D), (6, 10, 555, D),
        (7, 11, 100, D + dt.timedelta(hours=1))], schemas.ORDER_REQUESTS)
    now = dt.datetime(2026, 4, 1)
    out = ops.append_orders(reqs, _orders(spark), members, products, now)
    got = {r.request_id: (r.order_id, r.ordered_at, r.status) for r in out.collect()}
    assert got == {7: (7, D + dt.timedelta(hours=1), "0"), 1: (8, D + dt.timedelta(hours=5), "0"),
                   2: (9, now, "0")}
    rej = {r.request_id: r.reason for r in ops.order_request_rejects(reqs, members, products).collect()}
    assert rej == {3: "missing_user", 4: "missing_product", 5: "unknown_user", 6: "unknown_product"}
    assert ops.append_orders(reqs, _orders(spark), members, products, now, already_taken=out).count() == 0


def test_refresh_lands_increments_and_is_idempotent(spark, scratch):
    o, c = _orders(spark), _completions(spark)
    store = rf.LakeStore(spark, os.path.join(scratch, "lake"))
    wh = rf.Warehouse(spark, os.path.join(scratch, "wh"), orders_table="t_orders", completions_table="t_done")
    seed = spark.createDataFrame([("1_orders.csv", 1, HEADER)], schemas.LAKE_LINES)
    first = sorted(rf.refresh_warehouse(o, c, seed, store, wh, 1775001600000).collect())
    assert sorted(r.order_id for r in first) == [1, 2, 3, 5, 6]
    assert sorted(r.order_id for r in spark.table("t_done").collect()) == [2, 3, 77]
    again = rf.refresh_warehouse(o, c, seed, store, wh, 1775001600001)
    assert sorted(again.collect()) == first
    lines = rf.lake_lines_of(seed, store)
    inv = {r.file_name: r.records for r in lk.lake_file_inventory(lines).collect()}
    assert inv["3_orders.csv"] == 0 and inv["3_completed_orders.csv"] == 0 and inv["2_orders.csv"] == 5


@pytest.mark.parametrize("written", [0, 1])
def test_cycle_stopped_after_landing_is_finished_by_the_next(spark, scratch, monkeypatch, written):
    o, c = _orders(spark), _completions(spark)
    store = rf.LakeStore(spark, os.path.join(scratch, "lake"))
    names = {"orders_table": f"stopped_o{written}", "completions_table": f"stopped_c{written}"}
    wh = rf.Warehouse(spark, os.path.join(scratch, "wh"), **names)
    seed = spark.createDataFrame([("1_orders.csv", 1, HEADER)], schemas.LAKE_LINES)
    rf.refresh_warehouse(o.where("order_id < 3"), c.where("false"), seed, store, wh, 1)
    write, done = wh._write_batches, []

    def stop(*args):
        if len(done) == written:
            raise RuntimeError("stopped")
        done.append(write(*args))

    monkeypatch.setattr(wh, "_write_batches", stop)
    with pytest.raises(RuntimeError):
        rf.refresh_warehouse(o, c, seed, store, wh, 2)
    again = rf.Warehouse(spark, os.path.join(scratch, "wh"), **names)
    ids = sorted(r.order_id for r in rf.refresh_warehouse(o, c, seed, store, again, 3).collect())
    landed = lk.valid_order_records(rf.lake_lines_of(seed, store))
    assert ids == [1, 2, 3, 5, 6] and sorted(r.order_id for r in landed.collect()) == ids
    assert sorted(r.order_id for r in again.completions().collect()) == [2, 3, 77]


def test_warehouse_keeps_managed_tables_of_its_name(spark, scratch):
    name = f"managed_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(name)
    try:
        wh = rf.Warehouse(spark, scratch, orders_table=name, completions_table="unused")
        with pytest.raises(ValueError):
            wh.rebuild(spark.createDataFrame([("1_orders.csv", 1, HEADER)], schemas.LAKE_LINES))
        assert spark.table(name).count() == 3
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_catalog_rerun_with_more_names(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    for count in (8, 10):
        names = [("tools", i, f"name {i}") for i in range(count)]
        spark.createDataFrame(names, schemas.CATALOG_NAMES).write.mode("overwrite").parquet(f"{data}/catalog_names.parquet")
        rows = jobs.run_build_catalog(spark, data, out_dir=out).collect()
        assert sorted(r.name for r in rows) == sorted(name for *_, name in names)
        assert sorted(r.product_id for r in rows) == list(range(1, count + 1))


def test_preview_reads_the_table_or_a_few_records(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    parsed = jobs.run_warehouse_preview(spark, data, n=7, out_dir=scratch).collect()
    table = set(jobs.run_clean_lake_orders(spark, data, out_dir=scratch).collect())
    again = jobs.run_warehouse_preview(spark, os.path.join(scratch, "no data"), n=7, out_dir=scratch).collect()
    assert len(parsed) == len(again) == 7 and set(parsed) | set(again) <= table


def test_catch_up_equals_one_refresh_and_resumes(spark, scratch):
    o, c = _orders(spark), _completions(spark)
    seed = spark.createDataFrame([("1_orders.csv", 1, HEADER)], schemas.LAKE_LINES)
    one_store = rf.LakeStore(spark, os.path.join(scratch, "one"))
    one = rf.refresh_warehouse(o, c, seed, one_store,
                               rf.Warehouse(spark, os.path.join(scratch, "w1"), orders_table="a1",
                                            completions_table="b1"), 1)
    expected = sorted(one.collect())
    store = rf.LakeStore(spark, os.path.join(scratch, "many"))
    wh = rf.Warehouse(spark, os.path.join(scratch, "w2"), orders_table="a2", completions_table="b2")
    rf.catch_up_refresh(o, c, seed, store, wh, 1, max_cycles=1)      # stopped after one cycle
    result = rf.catch_up_refresh(o, c, seed, store, wh, 100)          # restart resumes
    assert sorted(result.collect()) == expected
    batches = lk.lake_file_inventory(rf.lake_lines_of(seed, store)).where("table_name = 'orders'").count()
    assert batches >= 4


def test_catch_up_looks_for_new_rows_once(spark, scratch, monkeypatch):
    searched = []
    search = rf._incremental
    monkeypatch.setattr(rf, "_incremental", lambda source, cursor, *rest: searched.append(cursor) or search(source, cursor, *rest))
    store = rf.LakeStore(spark, os.path.join(scratch, "lake"))
    wh = rf.Warehouse(spark, os.path.join(scratch, "w"), orders_table="a3", completions_table="b3")
    rf.catch_up_refresh(_orders(spark), _completions(spark), None, store, wh, 1)
    assert len(store.files()) > 2
    assert sorted(searched) == ["completed_at", "ordered_at"]


def test_merge_order_state_incremental_equals_all_at_once(spark):
    o, c = _orders(spark), _completions(spark)
    b1 = rf.batch_file_lines(rf.export_envelope(o.where("order_id <= 3"), 10), 1, "orders").unionByName(
        rf.batch_file_lines(rf.export_completion_envelope(c.where("order_id = 3"), 10), 1, "completed_orders"))
    b2 = rf.batch_file_lines(rf.export_envelope(o.where("order_id >= 2"), 20), 2, "orders").unionByName(
        rf.batch_file_lines(rf.export_completion_envelope(c, 20), 2, "completed_orders"))
    whole = rf.order_state_view(rf.merge_order_state(None, rf.order_state_updates(b1.unionByName(b2))))
    s1 = rf.merge_order_state(None, rf.order_state_updates(b1))
    s2 = rf.merge_order_state(s1, rf.order_state_updates(b2))
    s3 = rf.merge_order_state(s2, rf.order_state_updates(b2))
    assert sorted(rf.order_state_view(s2).collect()) == sorted(whole.collect())
    assert sorted(rf.order_state_view(s3).collect()) == sorted(whole.collect())
    by_id = {r.order_id: r for r in whole.collect()}
    assert 77 not in by_id and by_id[3].is_completed and not by_id[1].is_completed


def test_order_state_store_rerun_changes_nothing(spark, scratch):
    o = _orders(spark)
    lines = rf.batch_file_lines(rf.export_envelope(o, 10), 1, "orders")
    store = rf.OrderStateStore(spark, os.path.join(scratch, "state"))
    first = sorted(rf.order_state_view(store.merge(rf.order_state_updates(lines))).collect())
    second = sorted(rf.order_state_view(store.merge(rf.order_state_updates(lines))).collect())
    # order 4 has no order time, so its landed record is invalid and it has no state row
    assert first == second and len(first) == 5


def test_merge_rewrites_touched_partitions_only(spark, scratch):
    o = _orders(spark)
    store = rf.OrderStateStore(spark, os.path.join(scratch, "state"), ids_per_partition=2)
    land = lambda rows, batch: rf.order_state_updates(rf.batch_file_lines(rf.export_envelope(rows, batch), batch, "orders"))
    files = lambda: {r[0] for r in spark.read.parquet(store.root).select("_metadata.file_path").distinct().collect()}
    store.merge(land(o, 10))
    before = files()
    state = store.merge(land(o.where("order_id = 6").withColumn("user_id", F.lit(77)), 20))
    changed = files() - before
    assert len(changed) == 1 and "id_range=3" in changed.pop() and len(before & files()) == len(before) - 1
    assert {r.order_id: r.user_id for r in state.collect()} == {1: 10, 2: 10, 3: 11, 5: 99, 6: 77}


def test_cursor_missed_rows_lists_late_commits(spark, scratch):
    o, c = _orders(spark), _completions(spark)
    seed = spark.createDataFrame([("1_orders.csv", 1, HEADER)], schemas.LAKE_LINES)
    store = rf.LakeStore(spark, os.path.join(scratch, "lake"))
    wh = rf.Warehouse(spark, os.path.join(scratch, "wh"), orders_table="m_o", completions_table="m_c")
    rf.refresh_warehouse(o, c, seed, store, wh, 1).count()
    lines = rf.lake_lines_of(seed, store)
    assert rf.cursor_missed_rows(o, c, lines).count() == 0
    # A completion committed after the refresh, with a time before the landed cursor.
    late = c.unionByName(spark.createDataFrame([(1, D + dt.timedelta(minutes=30), "1")], schemas.COMPLETIONS))
    missed = rf.cursor_missed_rows(o, late, lines).collect()
    assert [(r.table_name, r.order_id) for r in missed] == [("completed_orders", 1)]
    assert rf.extract_new_completions(late, lines).count() == 0
