"""Declared constraints of the operational tables, checked in bulk.

The source database declares keys, required columns, status domains and
foreign keys, but the extracted data is not guaranteed to respect them.  The
report counts violations of each rule; every rule always has a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.orders import flag_unknown

STATUS_DOMAIN = ["0", "1"]

CONSTRAINT_REPORT_SQL = """
SELECT 'members' AS table_name, 'duplicate_key' AS rule,
       (SELECT count(*) FROM (SELECT user_id FROM members WHERE user_id IS NOT NULL
                              GROUP BY user_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'members', 'missing_name', (SELECT count(*) FROM members WHERE name IS NULL)
UNION ALL SELECT 'product_rows', 'duplicate_key',
       (SELECT count(*) FROM (SELECT product_id FROM product_rows WHERE product_id IS NOT NULL
                              GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'product_rows', 'missing_category', (SELECT count(*) FROM product_rows WHERE category IS NULL)
UNION ALL SELECT 'order_rows', 'duplicate_key',
       (SELECT count(*) FROM (SELECT order_id FROM order_rows WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'order_rows', 'missing_required',
       (SELECT count(*) FROM order_rows WHERE order_id IS NULL OR user_id IS NULL OR product_id IS NULL)
UNION ALL SELECT 'order_rows', 'bad_status',
       (SELECT count(*) FROM order_rows WHERE status IS NOT NULL AND status NOT IN ('0', '1'))
UNION ALL SELECT 'order_rows', 'unknown_user',
       (SELECT count(*) FROM order_rows o WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = o.user_id))
UNION ALL SELECT 'order_rows', 'unknown_product',
       (SELECT count(*) FROM order_rows o
        WHERE NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.product_id = o.product_id))
UNION ALL SELECT 'completion_rows', 'duplicate_key',
       (SELECT count(*) FROM (SELECT order_id FROM completion_rows WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'completion_rows', 'bad_status',
       (SELECT count(*) FROM completion_rows WHERE status IS NOT NULL AND status NOT IN ('0', '1'))
UNION ALL SELECT 'completion_rows', 'unknown_order',
       (SELECT count(*) FROM completion_rows c
        WHERE NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = c.order_id))
"""


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, with their number of rows."""
    return (df.select(key).where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def _rules(table: str, agg_df: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame of rule counts into (table_name, rule, violations) rows."""
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg_df.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long"))


def _dup_count(df: DataFrame, key: str) -> DataFrame:
    return duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("duplicate_key"))


def constraint_report(members: DataFrame, products: DataFrame, orders: DataFrame,
                      completions: DataFrame) -> DataFrame:
    """Violation counts per (table, rule) for keys, required columns, domains and references."""
    bad_status = F.col("status").isNotNull() & ~F.col("status").isin(*STATUS_DOMAIN)

    m = members.agg(F.count_if(F.col("name").isNull()).alias("missing_name"))
    p = products.agg(F.count_if(F.col("category").isNull()).alias("missing_category"))

    o = orders.select("order_id", "user_id", "product_id", "status")
    o = flag_unknown(o, "user_id", members, "user_id", "_unknown_user")
    o = flag_unknown(o, "product_id", products, "product_id", "_unknown_product")
    o = o.agg(
        F.count_if(F.col("order_id").isNull() | F.col("user_id").isNull()
                   | F.col("product_id").isNull()).alias("missing_required"),
        F.count_if(bad_status).alias("bad_status"),
        F.count_if(F.col("_unknown_user")).alias("unknown_user"),
        F.count_if(F.col("_unknown_product")).alias("unknown_product"),
    )

    c = completions.select("order_id", "status")
    c = flag_unknown(c, "order_id", orders, "order_id", "_unknown_order")
    c = c.agg(F.count_if(bad_status).alias("bad_status"),
              F.count_if(F.col("_unknown_order")).alias("unknown_order"))

    parts = [
        _rules("members", _dup_count(members, "user_id"), ["duplicate_key"]),
        _rules("members", m, ["missing_name"]),
        _rules("product_rows", _dup_count(products, "product_id"), ["duplicate_key"]),
        _rules("product_rows", p, ["missing_category"]),
        _rules("order_rows", _dup_count(orders, "order_id"), ["duplicate_key"]),
        _rules("order_rows", o, ["missing_required", "bad_status", "unknown_user", "unknown_product"]),
        _rules("completion_rows", _dup_count(completions, "order_id"), ["duplicate_key"]),
        _rules("completion_rows", c, ["bad_status", "unknown_order"]),
    ]
    return reduce(DataFrame.unionByName, parts)
