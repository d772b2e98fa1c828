"""Operators on the operational order tables.

Orders and completions are large and keyed by ``order_id``, so their joins are
shuffle joins on a unique key (no skew).  Members and products are joined by
first reducing the large side to its distinct keys (a map-side partial
aggregate that collapses a hot member or product before any shuffle), testing
those keys, and joining the small result back with a size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ordering import seeded_md5
from orderflow.operators.joins import dimension_keys, key_flag
from orderflow.operators.keys import assign_sequential_ids

OPEN_STATUS = "0"
DONE_STATUS = "1"


def _ts_lit(now) -> Column:
    """``now`` as a timestamp column: a column as is, or a datetime or text literal."""
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def flag_unknown(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true where ``fact.key`` is null or not a ``dim.dim_key``.

    A dimension whose key count fits a broadcast is broadcast, so the large
    side is never shuffled (and a hot key never lands in one task).  A larger
    dimension is tested against the fact's distinct keys (a partial aggregate
    that collapses hot keys before the shuffle); only the unknown keys are
    joined back.
    """
    keys, small = dimension_keys(dim, dim_key, key)
    if small:
        known = F.broadcast(keys.distinct().withColumn("_known", F.lit(True)))
        flagged = fact.join(known, key, "left")
        return flagged.withColumn(flag, F.coalesce(~F.col("_known"), F.lit(True))).drop("_known")
    fact_keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = fact_keys.join(keys, key, "left_anti").withColumn(flag, F.lit(True))
    flagged = fact.join(unknown, key, "left")
    return flagged.withColumn(flag, F.coalesce(F.col(flag), F.col(key).isNull()))


def with_completion_flag(orders: DataFrame, completions: DataFrame, flag: str = "has_completion") -> DataFrame:
    """Add boolean ``flag``: the order id occurs in ``completions``."""
    done = key_flag(completions, "order_id", flag)
    return orders.join(done, "order_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---------------------------------------------------------------- pending orders

PENDING_ORDERS_SQL = """
SELECT order_id, user_id, product_id, ordered_at
FROM order_rows o
WHERE NOT EXISTS (SELECT 1 FROM completion_rows c WHERE c.order_id = o.order_id)
"""


def pending_orders(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Orders without a completion (an anti join; the stored status plays no part)."""
    return (orders.join(completions.select("order_id"), "order_id", "left_anti")
                  .select("order_id", "user_id", "product_id", "ordered_at"))


COMPLETION_ORPHANS_SQL = """
SELECT order_id, completed_at
FROM completion_rows c
WHERE NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = c.order_id)
"""


def completion_orphans(completions: DataFrame, orders: DataFrame) -> DataFrame:
    """Completions that point at no known order."""
    return (completions.join(orders.select("order_id"), "order_id", "left_anti")
                       .select("order_id", "completed_at"))


ORDER_ORPHANS_SQL = """
SELECT order_id, user_id, product_id, unknown_user, unknown_product FROM (
  SELECT o.order_id, o.user_id, o.product_id,
         NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = o.user_id) AS unknown_user,
         NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = o.product_id) AS unknown_product
  FROM order_rows o)
WHERE unknown_user OR unknown_product
"""


def order_orphans(orders: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose user or product does not exist, with one flag for each."""
    o = orders.select("order_id", "user_id", "product_id")
    o = flag_unknown(o, "user_id", members, "user_id", "unknown_user")
    o = flag_unknown(o, "product_id", products, "product_id", "unknown_product")
    return (o.where(F.col("unknown_user") | F.col("unknown_product"))
             .select("order_id", "user_id", "product_id", "unknown_user", "unknown_product"))


ORDER_STATUS_MISMATCH_SQL = """
SELECT order_id, status, has_completion FROM (
  SELECT o.order_id, o.status,
         EXISTS (SELECT 1 FROM completion_rows c WHERE c.order_id = o.order_id) AS has_completion
  FROM order_rows o)
WHERE status IS NULL OR status <> CASE WHEN has_completion THEN '1' ELSE '0' END
"""


def order_status_mismatch(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Orders whose stored status is not '1' when completed, '0' otherwise."""
    o = with_completion_flag(orders.select("order_id", "status"), completions)
    expected = F.when(F.col("has_completion"), F.lit(DONE_STATUS)).otherwise(F.lit(OPEN_STATUS))
    return (o.where(F.col("status").isNull() | (F.col("status") != expected))
             .select("order_id", "status", "has_completion"))


OPEN_ORDERS_BY_STATUS_SQL = """
SELECT user_id, order_id FROM order_rows WHERE status = '0'
"""


def open_orders_by_status(orders: DataFrame, status: str = OPEN_STATUS) -> DataFrame:
    """Orders whose stored status equals ``status`` exactly (completions not consulted)."""
    return orders.where(F.col("status") == F.lit(status)).select("user_id", "order_id")


# ---------------------------------------------------------------- random picks

SAMPLE_OPEN_ORDERS_SQL = """
SELECT user_id, order_id FROM order_rows WHERE status = '0'
ORDER BY md5('42:' || CAST(order_id AS VARCHAR)), order_id LIMIT 1
"""


def sample_open_orders(orders: DataFrame, k: int = 1, seed: int = 42) -> DataFrame:
    """k open orders picked at random, repeatably: the smallest seeded MD5 of the id."""
    cand = orders.where(F.col("status") == F.lit(OPEN_STATUS)).select(
        "user_id", "order_id", seeded_md5(seed, "order_id").alias("_pick"))
    return cand.orderBy("_pick", "order_id").limit(k).select("user_id", "order_id")


SAMPLE_PRODUCTS_SQL = """
SELECT product_id, category FROM product_rows
ORDER BY md5('42:' || CAST(product_id AS VARCHAR)), product_id LIMIT 1
"""


def sample_products(products: DataFrame, k: int = 1, seed: int = 42) -> DataFrame:
    """k products picked at random, repeatably: the smallest seeded MD5 of the id."""
    cand = products.select("product_id", "category", seeded_md5(seed, "product_id").alias("_pick"))
    return cand.orderBy("_pick", "product_id").limit(k).select("product_id", "category")


# ---------------------------------------------------------------- completing orders

def complete_pending_orders(orders: DataFrame, completions: DataFrame, now) -> DataFrame:
    """One completion stamped ``now`` with status '1' for every order that has none."""
    return (orders.select("order_id").join(completions.select("order_id"), "order_id", "left_anti")
                  .select("order_id", _ts_lit(now).alias("completed_at"), F.lit(DONE_STATUS).alias("status")))


# ---------------------------------------------------------------- order intake

def _distinct_requests(requests: DataFrame) -> DataFrame:
    # Double submits repeat a whole row; they are one request.
    return requests.select("request_id", "user_id", "product_id", "requested_at").distinct()


def _flag_request_refs(req: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    req = flag_unknown(req, "user_id", members, "user_id", "_unknown_user")
    return flag_unknown(req, "product_id", products, "product_id", "_unknown_product")


ORDER_REQUEST_REJECTS_SQL = """
SELECT request_id, user_id, product_id, reason FROM (
  SELECT r.request_id, r.user_id, r.product_id,
         CASE WHEN r.user_id IS NULL THEN 'missing_user'
              WHEN r.product_id IS NULL THEN 'missing_product'
              WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = r.user_id) THEN 'unknown_user'
              WHEN NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = r.product_id)
                THEN 'unknown_product'
         END AS reason
  FROM (SELECT DISTINCT request_id, user_id, product_id, requested_at FROM order_requests) r)
WHERE reason IS NOT NULL
"""


def order_request_rejects(requests: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Requests refused for a missing or unknown user or product, with the first reason."""
    req = _flag_request_refs(_distinct_requests(requests), members, products)
    reason = (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
               .when(F.col("product_id").isNull(), F.lit("missing_product"))
               .when(F.col("_unknown_user"), F.lit("unknown_user"))
               .when(F.col("_unknown_product"), F.lit("unknown_product")))
    return (req.select("request_id", "user_id", "product_id", reason.alias("reason"))
               .where(F.col("reason").isNotNull()))


APPEND_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, product_id, requested_at FROM order_requests),
ok AS (
  SELECT request_id, user_id, product_id,
         coalesce(requested_at, TIMESTAMPTZ '2026-04-01 00:00:00+00') AS ordered_at
  FROM r
  WHERE user_id IN (SELECT user_id FROM members) AND product_id IN (SELECT product_id FROM product_rows))
SELECT request_id,
       (SELECT max(order_id) FROM order_rows) + row_number() OVER (ORDER BY ordered_at, request_id) AS order_id,
       user_id, product_id, ordered_at, '0' AS status
FROM ok
"""

# Clock used by the registered intake job, so that reruns give the same rows.
INTAKE_CLOCK = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)


def append_orders(requests: DataFrame, orders: DataFrame, members: DataFrame,
                  products: DataFrame, now, already_taken: DataFrame | None = None) -> DataFrame:
    """Checked, numbered and stamped new orders from order requests.

    A request is accepted when its user and product exist.  ``ordered_at``
    defaults to ``now``; ids continue after the largest existing order id in
    the order of (ordered_at, request_id).  ``already_taken`` holds the rows
    appended by earlier runs: their requests are skipped and their ids not reused.
    """
    req = _distinct_requests(requests)
    if already_taken is not None:
        req = req.join(already_taken.select("request_id").distinct(), "request_id", "left_anti")
    req = _flag_request_refs(req, members, products)
    ok = (req.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                    & ~F.col("_unknown_user") & ~F.col("_unknown_product"))
             .select("request_id", "user_id", "product_id",
                     F.coalesce(F.col("requested_at"), _ts_lit(now)).alias("ordered_at")))
    used = orders.select("order_id")
    if already_taken is not None:
        used = used.unionAll(already_taken.select("order_id"))
    start = used.agg(F.max("order_id")).first()[0] or 0
    numbered = assign_sequential_ids(ok, ["ordered_at", "request_id"], "order_id", start=int(start))
    return numbered.select("request_id", "order_id", "user_id", "product_id", "ordered_at",
                           F.lit(OPEN_STATUS).alias("status"))
