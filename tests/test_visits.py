"""Visits, attributed orders and products viewed together, with one very busy user, against plain versions."""

import datetime as dt
import itertools
import random
from collections import Counter

from orderflow import schemas
from orderflow.operators import partitioning, visits

D = dt.datetime(2026, 3, 1, 23, 50)


def _messages(spark, views):
    """Views are (topic, user, item, seconds after D); offsets don't follow time, and one message comes twice."""
    rows = [(topic, i % 3, i, D + dt.timedelta(seconds=at), None, f"[{user}, {item}]".encode()) for i, (topic, user, item, at) in enumerate(views)]
    return spark.createDataFrame(rows + rows[:1] + [("productview", 9, 1, D, None, b"not a pair")], schemas.VIEW_MESSAGES)


def _views(rng):
    busy = [("productview", 1, rng.randrange(900), rng.randrange(2 * 10**6)) for _ in range(4000)]
    edges = [("productview", 2, 5, 0), ("orderview", 2, 6, 1799), ("productview", 2, 5, 3599), ("productview", 2, 7, 3599 + 1800)]
    return edges + busy + [(rng.choice(["productview", "orderview"]), rng.randrange(3, 40), rng.randrange(60), rng.randrange(10**5)) for _ in range(1500)]


def test_visits(spark):
    views = _views(random.Random(1))
    want, last = [], None
    for user, at, topic in sorted((user, at, topic) for topic, user, _, at in views):
        if last is None or last[0] != user or at - last[1] >= 1800:
            want.append([user, at, at, 0, 0])
        want[-1][2] = at
        want[-1][3 if topic == "productview" else 4] += 1
        last = user, at
    second = lambda t: int((t - D).total_seconds())
    found = [[r.user_id, second(r.started_at), second(r.ended_at), r.product_views, r.order_views]
             for r in visits.view_sessions(_messages(spark, views)).collect()]
    assert sorted(found) == want and [row[1:] for row in want if row[0] == 2] == [[0, 1799, 1, 1], [3599, 3599, 1, 0], [5399, 5399, 1, 0]]


def test_more_messages_get_more_tasks(spark, monkeypatch):
    messages = _messages(spark, _views(random.Random(1)))
    want = sorted(visits.view_sessions(messages).collect())
    monkeypatch.setattr(partitioning, "ROWS_PER_PART", 200)
    found = visits.view_sessions(messages)
    assert found.rdd.getNumPartitions() >= messages.count() / 200 > 8 and sorted(found.collect()) == want


def test_views_before_orders(spark):
    rng = random.Random(2)
    views = _views(rng) + [("productview", 1, 7, at) for at in range(0, 40000, 13)]
    orders = [(i, rng.choice([1, 1, 2, 8]), rng.choice([5, 7, 7, 300]), rng.choice([None, 13, 3599, rng.randrange(60000)])) for i in range(300)]
    table = spark.createDataFrame([(i, u, p, None if at is None else D + dt.timedelta(seconds=at), "0") for i, u, p, at in orders], schemas.ORDERS)
    want = {}
    for i, user, product, placed in orders:
        seen = [at for topic, u, p, at in views if topic == "productview" and (u, p) == (user, product) and placed is not None and at <= placed]
        want[i] = (D + dt.timedelta(seconds=max(seen)) if seen else None, len(seen))
    found = visits.attribute_orders_to_views(table, _messages(spark, views)).collect()
    assert len(found) == len(orders) and {r.order_id: (r.last_viewed_at, r.views) for r in found} == want


def test_products_viewed_together(spark, monkeypatch):
    monkeypatch.setattr(visits, "PRODUCTS_PER_PART", 50)  # the busy user's products make about 18 parts
    views = _views(random.Random(3))
    products = [(p, "x", None) for p in range(0, 900, 2)]
    viewed = {(user, item) for topic, user, item, _ in views if topic == "productview" and item % 2 == 0}
    common = Counter()
    for _, items in itertools.groupby(sorted(viewed), key=lambda pair: pair[0]):
        common.update(itertools.permutations([item for _, item in items], 2))
    want = []
    for product, others in itertools.groupby(sorted(common), key=lambda pair: pair[0]):
        ranked = sorted((-common[pair], pair[1]) for pair in others)[:10]
        want += [(product, rank, other, -n) for rank, (n, other) in enumerate(ranked, 1)]
    found = visits.also_viewed_products(_messages(spark, views), spark.createDataFrame(products, schemas.PRODUCTS))
    assert sorted(tuple(row) for row in found.collect()) == want
