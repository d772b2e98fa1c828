"""Envelope records: header handling, parsing by key name, rejects and the export round trip."""

import datetime as dt

from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.envelope import HEADER
from orderflow.plans import lake as lk
from orderflow.plans import refresh as rf

T0 = "2024-01-01T00:00:05.000000Z"


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.LAKE_LINES)


def test_valid_invalid_and_headers(spark):
    # Record ids and payloads below are made up for the test.
    rows = [
        ("1_orders.csv", 1, HEADER),
        ("1_orders.csv", 2, 'a1,1704067260000,"{""order_id"":1,""user_id"":17,""product_id"":42,'
                            '""orderedAt"":""' + T0 + '"",""status"":""0""}"'),
        # keys reordered, an extra key holding commas, escaped quotes and the word airbyte
        ("1_orders.csv", 3, 'a2,1704067260000,"{""status"":""0"",""_note"":""x \\""q\\"", airbyte, y"",'
                            '""orderedAt"":""' + T0 + '"",""product_id"":5,""user_id"":6,""order_id"":2}"'),
        ("1_orders.csv", 4, 'a3,1704067260000,"{""order_id"":3,""user_id"":6,""pro"'),          # truncated
        ("1_orders.csv", 5, 'a4,1704067260000,"{""order_id"":4,""user_id"":6,""product_id"":5,'
                            '""orderedAt"":""not a time""}"'),
        ("1_orders.csv", 6, 'a5,1704067260000,"{""order_id"":""5"",""user_id"":6,""product_id"":5,'
                            '""orderedAt"":""' + T0 + '""}"'),                                     # id as text
        ("1_orders.csv", 7, 'a6,1704067260000,"{""order_id"":6,""product_id"":5,""orderedAt"":""' + T0 + '""}"'),
        ("2_orders.csv", 1, HEADER),                                                               # header only
        ("2_completed_orders.csv", 1, HEADER),
        ("2_completed_orders.csv", 2, 'c1,1704067260000,"{""order_id"":1,""completedAt"":'
                                      '""2024-01-01T00:00:50.000000Z"",""status"":""1""}"'),
    ]
    lines = _lines(spark, rows)
    orders = sorted(lk.clean_lake_orders(lines).collect())
    assert [(r.order_id, r.user_id, r.product_id) for r in orders] == [(1, 17, 42), (2, 6, 5)]
    assert orders[0].ordered_at == dt.datetime(2024, 1, 1, 0, 0, 5)
    done = lk.clean_lake_completions(lines).collect()
    assert [(r.order_id, r.completed_at) for r in done] == [(1, dt.datetime(2024, 1, 1, 0, 0, 50))]
    rejects = {r.line_no: r for r in lk.lake_rejects(lines).collect()}
    assert set(rejects) == {4, 5, 6, 7}
    assert all(r.table_name == "orders" and r.reason for r in rejects.values())
    assert rejects[4].value == rows[3][2]
    inv = {r.file_name: r for r in lk.lake_file_inventory(lines).collect()}
    assert (inv["1_orders.csv"].lines, inv["1_orders.csv"].records, inv["1_orders.csv"].valid_records) == (7, 6, 2)
    assert (inv["2_orders.csv"].header_lines, inv["2_orders.csv"].records) == (1, 0)
    assert lk.next_batch_id(lines).first().batch_id == 3
    assert lk.latest_lake_file(lines).first().file_name == "2_orders.csv"


def test_payloads_are_one_json_object(spark):
    # Payloads below are made up for the test, most of them deliberately corrupted.
    good = '{"order_id":1,"user_id":2,"product_id":3,"orderedAt":"' + T0 + '"}'
    orders = {good: None, good + " trailing}": "malformed_json", good.replace('"', "'"): "malformed_json",
              good + ',{"a":1}': "malformed_json", good + "] x": "malformed_json", good[:40]: "malformed_json",
              "5": "not_json_object", "{}": "bad_order_id", good.replace("1,", "1.0,"): "bad_order_id",
              good.replace("{", '{"status":{"a":[1]},', 1): None}
    done = '{"order_id":1,"completedAt":"' + T0 + '"'
    completions = {done + ',"user_id":"any text"}': None, done + "} x}": "malformed_json"}
    rows = [(f"1_{table}.csv", i, 'id,1,"' + payload.replace('"', '""') + '"')
            for table, payloads in (("orders", orders), ("completed_orders", completions)) for i, payload in enumerate(payloads)]
    found = {(r.table_name, r.payload): r.problem for r in lk.lake_records(_lines(spark, rows)).collect()}
    assert found == {("orders", p): why for p, why in orders.items()} | {("completed_orders", p): why for p, why in completions.items()}


def test_batch_numbers_compare_as_numbers(spark):
    lines = _lines(spark, [("9_orders.csv", 1, HEADER), ("10_orders.csv", 1, HEADER)])
    assert lk.next_batch_id(lines).first().batch_id == 11
    assert lk.latest_lake_file(lines).first().batch_id == 10
    empty = _lines(spark, [])
    assert lk.next_batch_id(empty).first().batch_id == 1
    assert lk.latest_lake_file(empty).count() == 0


def test_export_then_parse_gives_back_the_rows(spark):
    src = spark.createDataFrame([
        (1, 17, 42, dt.datetime(2024, 1, 1, 0, 0, 5), "0"),
        (2, 18, 43, dt.datetime(2024, 1, 1, 0, 0, 5, 123456), None),
        (3, 19, 44, dt.datetime(2024, 2, 29, 23, 59, 59), ""),
    ], schemas.ORDERS)
    env = rf.export_envelope(src, 1704067260000)
    assert env.select("record_id").distinct().count() == 3
    payload = env.where(F.col("payload").contains('"order_id":1,')).first().payload
    assert payload == ('{"order_id":1,"user_id":17,"product_id":42,'
                       '"orderedAt":"2024-01-01T00:00:05.000000Z","status":"0"}')
    lines = rf.batch_file_lines(env, 7, "orders")
    assert lines.where(F.col("line_no") == 1).first().value == HEADER
    assert sorted(r.line_no for r in lines.collect()) == [1, 2, 3, 4]
    back = lk.valid_order_records(lines).select("order_id", "user_id", "product_id", "ordered_at", "status")
    assert sorted(back.collect()) == sorted(src.collect())


def test_positional_route_agrees_with_parse_on_clean_records(spark):
    rows = [("1_completed_orders.csv", 1, HEADER),
            ("1_completed_orders.csv", 2, 'c1,1704067260000,"{""order_id"":1,""completedAt"":'
                                          '""2024-01-01T00:00:50.000000Z"",""status"":""1""}"')]
    lines = _lines(spark, rows)
    legacy = lk.positional_parse_completions(lines).collect()
    assert [(r.order_id, r.completed_at) for r in legacy] == [("1", "2024-01-01T00:00:50.000000Z")]
    parsed = lk.clean_lake_completions(lines).first()
    assert str(parsed.order_id) == legacy[0].order_id
