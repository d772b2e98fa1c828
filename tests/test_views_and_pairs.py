"""View-message decoding and keyed-event operators on small, odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.messages import decode_view_value, encode_view_value
from orderflow.functions.text import digit_key, strip_white_space
from orderflow.operators import view_metrics

T = dt.datetime(2024, 1, 1)


def _messages(spark, values, topic="productview"):
    rows = [(topic, 0, i, T + dt.timedelta(seconds=i), None, None if v is None else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.VIEW_MESSAGES)


def test_decode_valid_and_reject_malformed(spark):
    good = ["[1, 42]", "[1,42]", " [ 1 , 42 ]\n", "[-3, 4]"]
    bad = ["oops", "[1]", "[1, 2, 3]", '[1, "x"]', "[1, null]", None, "", "{}", "[]", "[1.5, 2]",
           "[99999999999999999999, 1]", "[1, 2] x"]
    m = _messages(spark, good + bad)
    dec = view_metrics.decode_view_messages(m).orderBy("offset").collect()
    assert [(r.user_id, r.item_id) for r in dec] == [(1, 42), (1, 42), (1, 42), (-3, 4)]
    rej = view_metrics.view_message_rejects(m).orderBy("offset").collect()
    assert [r.value_text for r in rej] == bad


def test_repeated_messages_count_once(spark):
    m = _messages(spark, ["[1, 42]", "[2, 42]"])
    m = m.unionByName(m)
    assert view_metrics.decode_view_messages(m).count() == 2
    assert view_metrics.tag_view_windows(m).count() == 2


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame([(1, 42), (-5, 9007199254740993)], "u long, i long")
    enc = df.select(encode_view_value(F.col("u"), F.col("i")).alias("v"))
    assert [bytes(r.v) for r in enc.collect()] == [b"[1, 42]", b"[-5, 9007199254740993]"]
    back = enc.select(decode_view_value(F.col("v")).alias("d")).select("d.*").collect()
    assert [(r.user_id, r.item_id) for r in back] == [(1, 42), (-5, 9007199254740993)]


def test_digit_keys_and_strip(spark):
    df = spark.createDataFrame([("7",), ("k7",), (" 7 ",), ("item-007",), ("-7",), ("p7x1",), ("x",), ("",),
                                (None,), ("٣4",)], "key string")
    assert [r[0] for r in df.select(digit_key("key")).collect()] == \
        ["7", "7", "7", "007", "7", "71", "", "", None, "4"]
    names = spark.createDataFrame([("\t a b  ",), ("　x　",), (" ",), (None,), ("O’Hara",)], "n string")
    assert [r[0] for r in names.select(strip_white_space(F.col("n"))).collect()] == \
        ["a b", "x", "", None, "O’Hara"]


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, k, v, w, T + dt.timedelta(seconds=s)) for i, (k, v, w, s) in enumerate(rows)], schemas.PAIR_EVENTS)
