"""What visitors do over time: visits, views that lead to orders, products viewed together.

A few users and products make a large share of all views.  Each report here
splits such a key by something that doesn't grow with it: half hours and hours
of its time span, or parts of its product list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.messages import ORDER_VIEW_TOPIC, PRODUCT_VIEW_TOPIC, decoded_messages
from orderflow.operators.partitioning import parts_for
from orderflow.operators.view_metrics import DECODED_VIEWS_SQL
from orderflow.session import stored

# Minutes without a message after which a new visit starts.
VISIT_GAP_MINUTES = 30
# Products of one user that are paired with all of that user's products by one task.
PRODUCTS_PER_PART = 256

VIEW_SESSIONS_SQL = DECODED_VIEWS_SQL + """,
marked AS (
  SELECT user_id, topic, "timestamp" AS t,
         CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") < INTERVAL 30 MINUTE
              THEN 0 ELSE 1 END AS starts
  FROM decoded),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at,
       count(*) FILTER (WHERE topic = 'productview') AS product_views,
       count(*) FILTER (WHERE topic = 'orderview') AS order_views
FROM numbered GROUP BY user_id, visit
"""


def view_sessions(messages: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of every user: start, end and views of each topic.

    Messages less than ``gap_minutes`` apart belong to one visit.  Those of one
    slot of that length always do, so a user's messages are first summed per
    slot.  Only the slots are then put in order per user, and their number
    depends on the time span, not on how busy the user is.  Each task gets a
    bounded number of messages or slots.
    """
    gap = gap_minutes * 60_000_000
    parts = parts_for(messages)
    slots = (decoded_messages(messages)
             .withColumn("slot", F.floor(F.unix_micros("timestamp") / gap)).repartition(parts, "user_id", "slot")
             .groupBy("user_id", "slot")
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                  F.count_if(F.col("topic") == PRODUCT_VIEW_TOPIC).alias("product_views"),
                  F.count_if(F.col("topic") == ORDER_VIEW_TOPIC).alias("order_views")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    visits = slots.repartition(parts, "user_id").withColumn("starts", F.when(pause < gap, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(in_order))
    return (visits.groupBy("user_id", "visit")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum("product_views").alias("product_views"), F.sum("order_views").alias("order_views"))
            .drop("visit"))


ATTRIBUTE_ORDERS_SQL = DECODED_VIEWS_SQL + """
SELECT o.order_id, max(v."timestamp") AS last_viewed_at, count(v."timestamp") AS views
FROM order_rows o
LEFT JOIN decoded v ON v.topic = 'productview' AND v.user_id = o.user_id AND v.item_id = o.product_id
                   AND v."timestamp" <= o.ordered_at
GROUP BY o.order_id
"""


def attribute_orders_to_views(orders: DataFrame, messages: DataFrame, slot_minutes: int = 60) -> DataFrame:
    """Each order's last view of its product by its buyer up to the order, and how many there were.

    Orders and views of one buyer and product are merged in time order, never
    paired.  The running count and latest view start anew in each time slot and
    are completed from totals per slot, so a long history is spread over tasks.
    """
    pair = ["user_id", "product_id"]
    timed = orders.where(F.col("ordered_at").isNotNull()).select("order_id", *pair, F.col("ordered_at").alias("at"))
    views = (decoded_messages(messages, PRODUCT_VIEW_TOPIC)
             .select("user_id", F.col("item_id").alias("product_id"), F.col("timestamp").alias("at"))
             .join(timed.select(*pair).distinct(), pair, "left_semi")
             .groupBy(*pair, "at").agg(F.count(F.lit(1)).alias("views")))
    events = (views.withColumn("viewed_at", F.col("at"))
              .unionByName(timed.withColumn("views", F.lit(0).cast("long")), allowMissingColumns=True)
              .withColumn("slot", F.floor(F.unix_micros("at") / (slot_minutes * 60_000_000))))
    events = stored(events, "views-and-orders")
    in_slot = Window.partitionBy(*pair, "slot").orderBy("at")  # up to the same instant
    placed = events.select("order_id", *pair, "slot", F.sum("views").over(in_slot).alias("views"),
                           F.max("viewed_at").over(in_slot).alias("viewed_at")).where(F.col("order_id").isNotNull())
    earlier = Window.partitionBy(*pair).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy(*pair, "slot").agg(F.sum("views").alias("n"), F.max("viewed_at").alias("last"))
              .select(*pair, "slot", F.sum("n").over(earlier).alias("views_before"), F.max("last").over(earlier).alias("viewed_before")))
    found = placed.join(before, [*pair, "slot"]).select(
        "order_id", F.coalesce("viewed_at", "viewed_before").alias("last_viewed_at"),
        (F.col("views") + F.coalesce("views_before", F.lit(0))).alias("views"))
    untimed = orders.where(F.col("ordered_at").isNull()).select(
        "order_id", F.lit(None).cast("timestamp").alias("last_viewed_at"), F.lit(0).cast("long").alias("views"))
    return found.unionByName(untimed)


ALSO_VIEWED_SQL = DECODED_VIEWS_SQL + """,
viewed AS (
  SELECT DISTINCT user_id, item_id FROM decoded
  WHERE topic = 'productview' AND item_id IN (SELECT product_id FROM product_rows)),
common AS (
  SELECT a.item_id AS product_id, b.item_id AS also_viewed_id, count(*) AS common_viewers
  FROM viewed a JOIN viewed b ON b.user_id = a.user_id AND b.item_id <> a.item_id
  GROUP BY a.item_id, b.item_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY common_viewers DESC, also_viewed_id) AS INTEGER) AS rank,
       also_viewed_id, common_viewers
FROM common
QUALIFY rank <= 10
"""


def also_viewed_products(messages: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` other products that most viewers of each product also viewed.

    Every pair of products that a user viewed counts once.  The product list of
    a user who viewed very many is cut into parts, and each part is paired with
    the whole list by a task of its own.
    """
    viewed = (decoded_messages(messages, PRODUCT_VIEW_TOPIC).select("user_id", F.col("item_id").alias("product_id")).distinct()
              .join(products.select("product_id"), "product_id", "left_semi"))
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("user_id")) / PRODUCTS_PER_PART)
    viewed = stored(viewed.withColumn("parts", parts), "viewed-products")
    part = viewed.select("user_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("a"))
    whole = viewed.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                          F.col("product_id").alias("b"))
    common = (part.join(whole, ["user_id", "part"]).where(F.col("a") < F.col("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_viewers")))
    pair = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("also_viewed_id"))
    both = common.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))), "common_viewers")
    best = Window.partitionBy("product_id").orderBy(F.desc("common_viewers"), "also_viewed_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("product_id", "rank", "also_viewed_id", "common_viewers"))


SESSION_FUNNEL_SQL = DECODED_VIEWS_SQL + """,
e AS (
  SELECT user_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, topic AS kind FROM decoded
  UNION ALL
  SELECT user_id, CAST(ordered_at AT TIME ZONE 'UTC' AS DATE), 'order' FROM order_rows WHERE ordered_at IS NOT NULL)
SELECT user_id, day, count(*) FILTER (WHERE kind = 'productview') AS product_views,
       count(*) FILTER (WHERE kind = 'orderview') AS order_views, count(*) FILTER (WHERE kind = 'order') AS orders
FROM e WHERE user_id IN (SELECT user_id FROM members) GROUP BY user_id, day
"""


def session_funnel(members: DataFrame, messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Product views, order-status views and orders of each member and day.

    All three are counted in one aggregate, which sums up busy members before any shuffle.
    """
    views = decoded_messages(messages).select("user_id", F.to_date("timestamp").alias("day"), F.col("topic").alias("kind"))
    placed = orders.where(F.col("ordered_at").isNotNull()).select("user_id", F.to_date("ordered_at").alias("day"), F.lit("order").alias("kind"))
    of = lambda kind, name: F.count_if(F.col("kind") == kind).alias(name)
    days = views.unionByName(placed).groupBy("user_id", "day").agg(
        of(PRODUCT_VIEW_TOPIC, "product_views"), of(ORDER_VIEW_TOPIC, "order_views"), of("order", "orders"))
    return days.join(members.select("user_id"), "user_id", "left_semi")
