"""Reports over orders and completions: per member, per day, per category.

Aggregates are pre-aggregated on the large side before any join with a
dimension, so a hot member or product is collapsed by the map-side partial
aggregate instead of landing in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.joins import join_dimension
from orderflow.operators.orders import with_completion_flag

MEMBER_ORDER_SUMMARY_SQL = """
WITH o AS (
  SELECT o.user_id, o.ordered_at,
         EXISTS (SELECT 1 FROM completion_rows c WHERE c.order_id = o.order_id) AS done
  FROM order_rows o),
per_user AS (
  SELECT user_id, count(*) AS orders, count(*) FILTER (WHERE done) AS completed,
         min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
  FROM o GROUP BY user_id)
SELECT m.user_id, coalesce(p.orders, 0) AS orders, coalesce(p.completed, 0) AS completed,
       coalesce(p.orders, 0) - coalesce(p.completed, 0) AS pending,
       p.first_ordered_at, p.last_ordered_at
FROM members m LEFT JOIN per_user p ON p.user_id = m.user_id
"""


def member_order_summary(members: DataFrame, orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Per member: orders placed, completed and pending, first and last order time."""
    o = with_completion_flag(orders.select("order_id", "user_id", "ordered_at"), completions, "_done")
    per_user = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_done")).alias("completed"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
    )
    out = members.select("user_id").join(per_user, "user_id", "left")
    orders_n = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    done_n = F.coalesce(F.col("completed"), F.lit(0)).cast("long")
    return out.select("user_id", orders_n.alias("orders"), done_n.alias("completed"),
                      (orders_n - done_n).alias("pending"), "first_ordered_at", "last_ordered_at")


DAILY_ORDER_FUNNEL_SQL = """
SELECT CAST(o.ordered_at AS DATE) AS day, count(*) AS orders,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM completion_rows c WHERE c.order_id = o.order_id)) AS completed,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM completion_rows c WHERE c.order_id = o.order_id)) AS pending
FROM order_rows o WHERE o.ordered_at IS NOT NULL
GROUP BY 1
"""


def daily_order_funnel(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Per UTC order day: orders placed, completed and still pending."""
    o = orders.where(F.col("ordered_at").isNotNull()).select("order_id", "ordered_at")
    o = with_completion_flag(o, completions, "_done")
    return (o.groupBy(F.to_date("ordered_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_done")).alias("completed"))
             .withColumn("pending", F.col("orders") - F.col("completed")))


def completion_latencies(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """order_id, product_id and latency in microseconds of completed orders with both times."""
    o = orders.where(F.col("ordered_at").isNotNull()).select("order_id", "product_id", "ordered_at")
    c = completions.where(F.col("completed_at").isNotNull()).select("order_id", "completed_at")
    return o.join(c, "order_id").select(
        "order_id", "product_id",
        (F.unix_micros("completed_at") - F.unix_micros("ordered_at")).alias("latency_us"))


COMPLETION_LATENCY_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT p.category, epoch(c.completed_at) - epoch(o.ordered_at) AS latency_s
  FROM order_rows o JOIN completion_rows c ON c.order_id = o.order_id
  LEFT JOIN product_rows p ON p.product_id = o.product_id
  WHERE o.ordered_at IS NOT NULL AND c.completed_at IS NOT NULL)
SELECT category, count(*) AS completed_orders, avg(latency_s) AS avg_latency_s,
       CAST(floor(min(latency_s)) AS BIGINT) AS min_latency_s,
       CAST(floor(max(latency_s)) AS BIGINT) AS max_latency_s
FROM l GROUP BY category
"""


def completion_latency_by_category(orders: DataFrame, completions: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """Per product category: completed orders and mean, min and max latency in seconds."""
    lat = completion_latencies(orders, completions)
    per_product = lat.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latency_us").alias("s"),
        F.min("latency_us").alias("lo"), F.max("latency_us").alias("hi"))
    cats = products.select("product_id", "category")
    joined = join_dimension(per_product, cats, "product_id", "left")
    return joined.groupBy("category").agg(
        F.sum("n").alias("completed_orders"),
        (F.sum("s") / F.sum("n") / F.lit(1e6)).alias("avg_latency_s"),
        F.floor(F.min("lo") / F.lit(1e6)).cast("long").alias("min_latency_s"),
        F.floor(F.max("hi") / F.lit(1e6)).cast("long").alias("max_latency_s"),
    )


# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_completion_latency_quantiles(orders: DataFrame, completions: DataFrame,
                                        products: DataFrame) -> DataFrame:
    """Per category: exact count and approximate p50, p90 and p99 latency in seconds.

    ``percentile_approx`` keeps a bounded, mergeable summary per group, so a
    category with most of the orders needs no more memory than a small one.
    """
    lat = completion_latencies(orders, completions)
    cats = products.select("product_id", "category")
    rows = join_dimension(lat, cats, "product_id", "left")
    q = F.percentile_approx(F.col("latency_us") / F.lit(1e6), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("category", "n",
                        F.col("_q")[0].cast("double").alias("p50"),
                        F.col("_q")[1].cast("double").alias("p90"),
                        F.col("_q")[2].cast("double").alias("p99")))


DAILY_PENDING_BACKLOG_SQL = """
WITH o AS (SELECT order_id, ordered_at FROM order_rows WHERE ordered_at IS NOT NULL),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(CAST(ordered_at AS DATE)) AS lo, max(CAST(ordered_at AS DATE)) AS hi FROM o),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
done AS (
  SELECT o.order_id, greatest(CAST(o.ordered_at AS DATE), CAST(min(c.completed_at) AS DATE)) AS done_day
  FROM o JOIN completion_rows c ON c.order_id = o.order_id
  WHERE c.completed_at IS NOT NULL
  GROUP BY o.order_id, o.ordered_at)
SELECT d.day,
       (SELECT count(*) FROM o WHERE CAST(o.ordered_at AS DATE) <= d.day) AS placed_to_date,
       (SELECT count(*) FROM o WHERE CAST(o.ordered_at AS DATE) <= d.day)
         - (SELECT count(*) FROM done WHERE done.done_day <= d.day) AS backlog
FROM days d
"""


def daily_pending_backlog(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """For every UTC day from the first to the last order day: orders placed so far and still open.

    An order is closed at the end of day D when it was placed and completed
    before the next midnight, i.e. when the later of its order day and its
    earliest completion day is at most D.  Both counts are running sums over
    per-day counts, so only one small row per day is windowed.
    """
    o = orders.where(F.col("ordered_at").isNotNull()).select(
        "order_id", F.to_date("ordered_at").alias("order_day"))
    first_done = (completions.where(F.col("completed_at").isNotNull())
                  .groupBy("order_id").agg(F.min("completed_at").alias("completed_at")))
    done = (o.join(first_done, "order_id")
             .select(F.greatest(F.col("order_day"), F.to_date("completed_at")).alias("day")))
    placed_per_day = o.groupBy(F.col("order_day").alias("day")).agg(F.count(F.lit(1)).alias("placed"))
    done_per_day = done.groupBy("day").agg(F.count(F.lit(1)).alias("closed"))
    span = o.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    daily = (days.join(placed_per_day, "day", "left").join(done_per_day, "day", "left")
                 .fillna(0, ["placed", "closed"]))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    placed_to_date = F.sum("placed").over(upto)
    return daily.select("day", placed_to_date.cast("long").alias("placed_to_date"),
                        (placed_to_date - F.sum("closed").over(upto)).cast("long").alias("backlog"))


COMPLETION_SLA_BREACHES_SQL = """
SELECT CAST(o.ordered_at AT TIME ZONE 'UTC' AS DATE) AS day, p.category, count(*) AS orders,
       count(*) FILTER (WHERE c.completed_at - o.ordered_at > INTERVAL 24 HOUR) AS completed_late,
       count(*) FILTER (WHERE c.order_id IS NULL AND TIMESTAMPTZ '2026-03-31 00:00:00+00' - o.ordered_at > INTERVAL 24 HOUR) AS overdue
FROM order_rows o
LEFT JOIN completion_rows c ON c.order_id = o.order_id
LEFT JOIN product_rows p ON p.product_id = o.product_id
WHERE o.ordered_at IS NOT NULL
GROUP BY ALL
"""


def completion_sla_breaches(orders: DataFrame, completions: DataFrame, products: DataFrame, now, limit_hours: int = 24) -> DataFrame:
    """Per order day and category: orders, those completed after the time limit, and those still pending after it.

    An order is overdue when it has no completion and ``now`` is past its
    limit.  Orders are summed per product before the products are joined.
    """
    done = completions.select("order_id", "completed_at", F.lit(True).alias("done"))
    late = lambda end: F.unix_micros(end) - F.unix_micros("ordered_at") > limit_hours * 3_600_000_000
    per_product = (orders.where(F.col("ordered_at").isNotNull()).join(done, "order_id", "left")
                   .groupBy(F.to_date("ordered_at").alias("day"), "product_id")
                   .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late("completed_at")).alias("completed_late"),
                        F.count_if(F.col("done").isNull() & late(F.lit(now).cast("timestamp"))).alias("overdue")))
    return (per_product.join(products.select("product_id", "category"), "product_id", "left").groupBy("day", "category")
            .agg(*(F.sum(c).alias(c) for c in ("orders", "completed_late", "overdue"))))


COHORT_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ordered_at AT TIME ZONE 'UTC') AS DATE) AS week FROM order_rows
           WHERE ordered_at IS NOT NULL),
f AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
c AS (SELECT cohort_week, count(DISTINCT user_id) AS buyers FROM f GROUP BY cohort_week),
g AS (SELECT cohort_week, buyers, unnest(range(0, (SELECT max(week) FROM w) - cohort_week + 1, 7)) // 7 AS weeks_later FROM c)
SELECT g.cohort_week, CAST(g.weeks_later AS INTEGER) AS weeks_later, buyers, count(f.user_id) AS active, count(f.user_id) / buyers AS retention
FROM g LEFT JOIN f ON f.cohort_week = g.cohort_week AND f.week - f.cohort_week = 7 * g.weeks_later
GROUP BY g.cohort_week, g.weeks_later, buyers
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the users who first ordered in a week, how many ordered again in each later week.

    Weeks start on Monday.  A user's orders are first reduced to the weeks they fall in.
    """
    week = F.to_date(F.date_trunc("week", "ordered_at"))
    weeks = orders.where(F.col("ordered_at").isNotNull()).groupBy("user_id", week.alias("week")).agg(F.lit(1).alias("one"))
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", later.alias("weeks_later"), "week").agg(F.count("*").alias("active"))
    # From here on there is one row per pair of weeks.
    per_cohort = active.groupBy("cohort_week").agg(
        F.max("week").alias("last"), F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).alias("buyers"),
        F.map_from_entries(F.collect_list(F.struct("weeks_later", "active"))).alias("by_week"))
    last = per_cohort.agg(F.max("last").alias("last_week"))
    span = F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int"))
    return (per_cohort.join(F.broadcast(last)).select("cohort_week", F.explode(span).alias("weeks_later"), "buyers", "by_week")
            .select("cohort_week", "weeks_later", "buyers", F.coalesce(F.col("by_week")[F.col("weeks_later")], F.lit(0)).alias("active"))
            .withColumn("retention", F.col("active") / F.col("buyers")))
