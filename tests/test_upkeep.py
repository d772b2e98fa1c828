"""Compaction, repair and erasure keep their promises, also when they stop half-way."""

import datetime as dt
import os

import pytest

from orderflow import schemas
from orderflow.functions.envelope import HEADER
from orderflow.plans import jobs, upkeep
from orderflow.plans import lake as lk
from orderflow.plans import refresh as rf
from orderflow.sources.tables import ShopTables


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.mark.parametrize("stop_at", [0, 1, 2])
def test_compaction_keeps_what_the_lake_says(spark, data_root, scratch, monkeypatch, stop_at):
    t = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    store = rf.LakeStore(spark, os.path.join(scratch, "lake"))
    some = t.lake_lines.where("file_name like '5%'")
    done = some.where("file_name like '%completed%'")
    for batch in (3, 4):  # the same records twice
        store.write_batch(batch, some.subtract(done), done)
    facts = lambda: (set(lk.clean_lake_orders(store.lines()).collect()), set(lk.clean_lake_completions(store.lines()).collect()),
                     store.next_batch(None), rows(rf.extract_new_orders(t.order_rows, store.lines())),
                     rows(rf.extract_new_completions(t.completion_rows, store.lines())))
    before, rename, calls = facts(), rf._rename, []

    def stop(*args):
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        calls.append(rename(*args))

    monkeypatch.setattr(rf, "_rename", stop)
    with pytest.raises(RuntimeError):
        upkeep.compact_lake(store)
    monkeypatch.setattr(rf, "_rename", rename)
    store = rf.LakeStore(spark, store.root)
    assert facts() == before
    upkeep.compact_lake(store)
    records = lk.parse_lake_envelopes(store.lines())
    assert facts() == before and records.count() == records.select("table_name", "payload").distinct().count()
    assert store.lines().where("line_no = 1").select("value").distinct().collect() == [(HEADER,)] and list(store.files()) == [4]
    once = rows(store.lines())
    upkeep.compact_lake(store)
    assert rows(store.lines()) == once


def test_repair_lands_late_rows_once(spark, data_root, scratch, monkeypatch):
    data = os.path.join(data_root, "sf0.01")
    t = ShopTables(spark, data)
    finish = rf.Warehouse.finish

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rf.Warehouse, "finish", stop)  # lands the batch, then stops
    late = rf.cursor_missed_rows(t.order_rows, t.completion_rows, t.lake_lines).count()
    with pytest.raises(RuntimeError):
        jobs.run_repair_extract(spark, data, out_dir=scratch)
    monkeypatch.setattr(rf.Warehouse, "finish", finish)
    assert late > 0 and jobs.run_repair_extract(spark, data, out_dir=scratch).count() == 0
    lines = rf.lake_lines_of(t.lake_lines, rf.LakeStore(spark, os.path.join(scratch, "lake")))
    assert rows(rf.extract_new_orders(t.order_rows, lines)) == rows(rf.extract_new_orders(t.order_rows, t.lake_lines))
    both = spark.table("warehouse_orders").count() + spark.table("warehouse_completed_orders").count()
    assert both == lk.clean_lake_orders(t.lake_lines).count() + lk.clean_lake_completions(t.lake_lines).count() + late


def test_erasure_by_hand(spark, scratch):
    # Rows are made up for the test; several payloads and values are deliberately corrupted.
    now = dt.datetime(2026, 3, 1)
    line = lambda payload: 'id,1,"' + payload.replace('"', '""') + '"'
    order = '{"order_id":%d,"user_id":%d,"product_id":3,"orderedAt":"2026-03-01T00:00:00Z"}'
    records = {order % (10, 1): 1, order % (11, 2): 0, order % (12, 1): 1, '{"order_id":12,"completedAt":"x"}': 1, '{"user_id":1,"pro': 1,
               '{"user_id":1': 0, '{"user_id":11,"x":1}': 0, '{"order_id":10, "no': 1, '{"order_id":10': 0, '{"a":"\\"user_id\\":1,"}': 0}
    values = {b"[1, 5]": 1, b" [1]": 1, b'[1,"x",null]': 1, b"[1,2] x": 0, b'["1",2]': 0, b"[11,1]": 0, b"[1.0,2]": 0, b"[]": 0, b"1": 0, None: 0, b"[1": 0}
    tables = {
        "members": ([(1, "a", None), (2, "b", None), (11, "c", None)], 1),
        "order_rows": ([(10, 1, 3, now, "0"), (11, 2, 3, now, "0"), (12, 2, 3, None, None)], 1),
        "order_requests": ([(1, 1, 3, now), (1, 1, 3, now), (2, None, 3, now)], 2),
        "completion_rows": ([(10, now, "1"), (11, now, "1"), (12, None, "1"), (99, now, "1")], 2),
        "view_messages": ([("orderview", 0, i, now, None, v) for i, v in enumerate(values)], sum(values.values())),
        "lake_lines": ([("1_orders.csv", 1, HEADER)] + [("1_orders.csv", i, line(p)) for i, p in enumerate(records, 2)], sum(records.values()))}
    for name, (table, _) in tables.items():
        spark.createDataFrame(table, schemas.TABLES[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    report = jobs.run_erase_users(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
    assert {r.table_name: (r.erased, r.kept) for r in report.collect()} == {n: (gone, len(table) - gone) for n, (table, gone) in tables.items()}
    assert [r.order_id for r in spark.table("warehouse_orders").collect()] == [11]
    again = jobs.run_erase_users(spark, f"{scratch}/out", out_dir=f"{scratch}/again")
    assert all(r.erased == 0 for r in again.collect())


def test_order_cycle_resumes_and_repeats_nothing(spark, data_root, scratch, monkeypatch):
    data = os.path.join(data_root, "sf0.001")
    t = ShopTables(spark, data)
    land = rf.LakeStore.write_batch

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rf.LakeStore, "write_batch", stop)
    with pytest.raises(RuntimeError):
        jobs.run_order_cycle(spark, data, out_dir=scratch)
    monkeypatch.setattr(rf.LakeStore, "write_batch", land)
    batch = jobs.run_order_cycle(spark, data, out_dir=scratch).collect()
    taken = spark.read.parquet(f"{scratch}/orders").drop("request_id")
    done = t.completion_rows.unionByName(spark.read.parquet(f"{scratch}/completions"))
    everything = t.order_rows.unionByName(taken)
    assert done.select("order_id").distinct().count() == done.count() and not set(r[0] for r in everything.select("order_id").collect()) - set(
        r.order_id for r in done.collect())
    want = [("orders", *r) for r in rf.extract_new_orders(everything, t.lake_lines).collect()]
    want += [("completed_orders", r.order_id, None, None, r.completed_at, r.status) for r in rf.extract_new_completions(done, t.lake_lines).collect()]
    assert sorted((tuple(r)[1:] for r in batch), key=str) == sorted(want, key=str) and len({r.batch_id for r in batch}) == 1
    assert jobs.run_order_cycle(spark, data, out_dir=scratch).count() == 0


def test_catalog_sync_adds_names_once(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    first = jobs.run_sync_catalog(spark, data, out_dir=scratch)
    added = first.where("added").count()
    again = jobs.run_sync_catalog(spark, data, out_dir=scratch)
    assert added > 0 and again.where("added").count() == 0 and again.count() == first.count()
