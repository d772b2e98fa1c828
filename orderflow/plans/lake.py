"""The raw lake: envelope records, validity, warehouse tables and lake reports.

Input is a frame of lake lines (file_name, line_no, value), one row per text
line of a lake file ``<n>_orders.csv`` or ``<n>_completed_orders.csv``.  The
lines can come from the raw table of lines, from a ``LakeStore`` or both.

All reports share one parse of the lines (``lake_records``): header lines
(exactly the header text) are dropped, every other line is a CSV record whose
JSON payload is parsed by key name.  A record that cannot become a warehouse
row carries a ``problem`` text and goes to the rejects instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.envelope import (
    COMPLETIONS_TABLE, ORDERS_TABLE, file_batch_id, file_table_name, is_header, parse_instant,
    payload_json, payload_problem, record_fields, split_record,
)
from orderflow.functions.text import split_field, quoted_value, value_after_colon
from orderflow.operators.partitioning import spread

# DuckDB statements of the lake parse, shared by the statements below.  A
# record's payload is field 3 of the CSV line; '' + '""' unquoting is exact for
# the envelope layout (id and emit time never contain quotes or commas).
LAKE_RECORDS_SQL = r"""
WITH rec AS (
  SELECT file_name, line_no, value,
         CAST(regexp_extract(file_name, '^(\d+)_', 1) AS BIGINT) AS batch_id,
         regexp_extract(file_name, '^\d+_(.*?)(\.csv)?$', 1) AS table_name,
         regexp_extract(value, '^([^,"]*),([^,"]*),"(.*)"$', 1) AS record_id,
         try_cast(regexp_extract(value, '^([^,"]*),([^,"]*),"(.*)"$', 2) AS BIGINT) AS emitted_at,
         CASE WHEN regexp_matches(value, '^([^,"]*),([^,"]*),"(.*)"$')
              THEN replace(regexp_extract(value, '^([^,"]*),([^,"]*),"(.*)"$', 3), '""', '"') END AS payload
  FROM lake_lines
  WHERE value <> '"_airbyte_ab_id",_airbyte_emitted_at,_airbyte_data'),
js AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM rec),
typed AS (
  SELECT *,
    CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.product_id' AS BIGINT) END AS product_id,
    CASE WHEN json_type(j, '$.orderedAt') = 'VARCHAR'
              AND regexp_matches(j->>'$.orderedAt', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
         THEN try_cast(j->>'$.orderedAt' AS TIMESTAMPTZ) END AS ordered_at,
    CASE WHEN json_type(j, '$.completedAt') = 'VARCHAR'
              AND regexp_matches(j->>'$.completedAt', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$')
         THEN try_cast(j->>'$.completedAt' AS TIMESTAMPTZ) END AS completed_at
  FROM js),
valid_orders AS (
  SELECT file_name, line_no, batch_id, emitted_at, order_id, user_id, product_id, ordered_at FROM typed
  WHERE table_name = 'orders' AND batch_id IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL
    AND product_id IS NOT NULL AND ordered_at IS NOT NULL),
valid_completions AS (
  SELECT file_name, line_no, batch_id, emitted_at, order_id, completed_at FROM typed
  WHERE table_name = 'completed_orders' AND batch_id IS NOT NULL AND order_id IS NOT NULL
    AND completed_at IS NOT NULL)
"""


def lake_records(lines: DataFrame, headers: bool = False,
                 tables: tuple[str, ...] = (ORDERS_TABLE, COMPLETIONS_TABLE), few: bool = False) -> DataFrame:
    """Record lines of the lake files of ``tables``, parsed and checked.

    Columns: file_name, line_no, batch_id, table_name, value, record_id,
    emitted_at, payload, order_id, user_id, product_id, ordered_at,
    completed_at, status and ``problem`` (null when valid).  With ``headers``
    the header lines and files of other tables are kept too, flagged by
    ``is_header`` (headers have no problem; other tables' records do).

    The CSV split and the JSON parse each run once per line, in their own
    projections.  The checked rows come out of a one-row generator, so that
    filters on the results (``problem IS NULL``) stay above the parse instead
    of being pushed down and re-evaluating it.  ``few`` is for callers that
    stop after some rows: lines are then parsed as they are read.
    """
    table = file_table_name(F.col("file_name"))
    base = lines.select("file_name", "line_no", "value", is_header(F.col("value")).alias("is_header"),
                        table.alias("table_name"))
    if not headers:
        base = base.where(~F.col("is_header") & F.col("table_name").isin(*tables))
    csv = (base if few else spread(base)).select("*", F.when(~F.col("is_header"), split_record(F.col("value"))).alias("r"))
    rec = csv.select("file_name", "line_no", "value", "is_header", "table_name",
                     file_batch_id(F.col("file_name")).alias("batch_id"), *record_fields(F.col("r")))
    known = F.col("table_name").isin(ORDERS_TABLE, COMPLETIONS_TABLE)
    # One schema per table; each line is parsed with that of its own table.
    read = {t: F.when((F.col("table_name") == t) & ~F.col("is_header"), payload_json(F.col("payload"), t))
            for t in (ORDERS_TABLE, COMPLETIONS_TABLE) if t in tables}
    parsed = rec.select("*", *(column.alias(f"json_{t}") for t, column in read.items()))
    first = {t: F.get(f"json_{t}", F.lit(0)) for t in read}
    field = lambda name, *of: F.coalesce(F.lit(None), *(first[t][name] for t in of if t in first))
    both = (ORDERS_TABLE, COMPLETIONS_TABLE)
    whole = F.coalesce(*((F.size(f"json_{t}") == 2) & F.get(f"json_{t}", F.lit(1))["_end"] for t in read), F.lit(False))
    fields = parsed.select(*rec.columns, F.struct(
        whole.alias("is_json"), field("order_id", *both).cast("long").alias("order_id"),
        field("user_id", ORDERS_TABLE).cast("long").alias("user_id"),
        field("product_id", ORDERS_TABLE).cast("long").alias("product_id"),
        field("orderedAt", ORDERS_TABLE).cast("string").alias("orderedAt"),
        field("completedAt", COMPLETIONS_TABLE).cast("string").alias("completedAt"),
        field("status", *both).cast("string").alias("status")).alias("j"))
    typed = fields.select("*", parse_instant(F.col("j.orderedAt")).alias("ordered_at"),
                          parse_instant(F.col("j.completedAt")).alias("completed_at"))
    instant = F.coalesce(F.col("ordered_at"), F.col("completed_at"))
    problem = (F.when(F.col("is_header"), F.lit(None).cast("string"))
                .when(~known, F.lit("unknown_table"))
                .when(F.col("batch_id").isNull(), F.lit("bad_file_name"))
                .when(~F.col("fields_ok"), F.lit("bad_csv_record"))
                .otherwise(payload_problem(F.col("table_name"), F.col("payload"), F.col("j"), instant)))
    row = F.struct(
        "file_name", "line_no", "batch_id", "table_name", "value", "record_id", "emitted_at", "payload",
        F.col("j.order_id").alias("order_id"), F.col("j.user_id").alias("user_id"),
        F.col("j.product_id").alias("product_id"), "ordered_at", "completed_at", F.col("j.status").alias("status"),
        problem.alias("problem"), "is_header")
    out = typed.select(F.inline(F.array(row)))
    return out if headers else out.drop("is_header")


def _parsed(lines: DataFrame) -> DataFrame:
    """``lake_records`` of lines, or the frame itself when it is already parsed."""
    return lines if "problem" in lines.columns else lake_records(lines)


def valid_order_records(lines: DataFrame) -> DataFrame:
    """Valid order records with their file, line, batch and emit time."""
    r = lines if "problem" in lines.columns else lake_records(lines, tables=(ORDERS_TABLE,))
    return (r.where((F.col("table_name") == ORDERS_TABLE) & F.col("problem").isNull())
             .select("file_name", "line_no", "batch_id", "emitted_at", "order_id", "user_id",
                     "product_id", "ordered_at", "status"))


def valid_completion_records(lines: DataFrame) -> DataFrame:
    """Valid completion records with their file, line, batch and emit time."""
    r = lines if "problem" in lines.columns else lake_records(lines, tables=(COMPLETIONS_TABLE,))
    return (r.where((F.col("table_name") == COMPLETIONS_TABLE) & F.col("problem").isNull())
             .select("file_name", "line_no", "batch_id", "emitted_at", "order_id", "completed_at", "status"))


# ---------------------------------------------------------------- envelopes

PARSE_LAKE_ENVELOPES_SQL = r"""
SELECT file_name, line_no,
       CAST(regexp_extract(file_name, '^(\d+)_', 1) AS BIGINT) AS batch_id,
       regexp_extract(file_name, '^\d+_(.*?)(\.csv)?$', 1) AS table_name,
       regexp_extract(value, '^([^,"]*),([^,"]*),"(.*)"$', 1) AS record_id,
       try_cast(regexp_extract(value, '^([^,"]*),([^,"]*),"(.*)"$', 2) AS BIGINT) AS emitted_at,
       replace(regexp_extract(value, '^([^,"]*),([^,"]*),"(.*)"$', 3), '""', '"') AS payload
FROM lake_lines
WHERE value <> '"_airbyte_ab_id",_airbyte_emitted_at,_airbyte_data'
"""


def parse_lake_envelopes(lines: DataFrame, with_value: bool = False) -> DataFrame:
    """Every non-header line as an envelope: batch, table, record id, emit time, payload text; on request the raw line."""
    value = ["value"] if with_value else []
    split = (spread(lines.where(~is_header(F.col("value"))))
             .select("file_name", "line_no", *value, split_record(F.col("value")).alias("r")))
    return split.select("file_name", "line_no",
                        file_batch_id(F.col("file_name")).alias("batch_id"),
                        file_table_name(F.col("file_name")).alias("table_name"),
                        *record_fields(F.col("r"))[:3], *value)


# ---------------------------------------------------------------- warehouse tables

CLEAN_LAKE_ORDERS_SQL = LAKE_RECORDS_SQL + """
SELECT order_id, user_id, product_id, ordered_at FROM valid_orders
"""


def clean_lake_orders(lines: DataFrame) -> DataFrame:
    """The typed warehouse orders: one row per valid order record line, duplicates kept."""
    return valid_order_records(lines).select("order_id", "user_id", "product_id", "ordered_at")


CLEAN_LAKE_COMPLETIONS_SQL = LAKE_RECORDS_SQL + """
SELECT order_id, completed_at FROM valid_completions
"""


def clean_lake_completions(lines: DataFrame) -> DataFrame:
    """The typed warehouse completions: one row per valid completion record line."""
    return valid_completion_records(lines).select("order_id", "completed_at")


LAKE_REJECTS_SQL = LAKE_RECORDS_SQL + """
SELECT file_name, line_no, table_name, value FROM typed
WHERE table_name IN ('orders', 'completed_orders')
  AND NOT EXISTS (SELECT 1 FROM valid_orders v WHERE v.file_name = typed.file_name AND v.line_no = typed.line_no)
  AND NOT EXISTS (SELECT 1 FROM valid_completions v
                  WHERE v.file_name = typed.file_name AND v.line_no = typed.line_no)
"""


def lake_rejects(lines: DataFrame) -> DataFrame:
    """Record lines that cannot become warehouse rows, with the raw line and a reason."""
    r = _parsed(lines)
    return (r.where(F.col("problem").isNotNull())
             .select("file_name", "line_no", "table_name", "value", F.col("problem").alias("reason")))


# ---------------------------------------------------------------- lake reports

LAKE_FILE_INVENTORY_SQL = LAKE_RECORDS_SQL + """
SELECT l.file_name,
       CAST(regexp_extract(l.file_name, '^(\\d+)_', 1) AS BIGINT) AS batch_id,
       regexp_extract(l.file_name, '^\\d+_(.*?)(\\.csv)?$', 1) AS table_name,
       count(*) AS lines,
       count(*) FILTER (WHERE l.value = '"_airbyte_ab_id",_airbyte_emitted_at,_airbyte_data') AS header_lines,
       count(*) FILTER (WHERE l.value <> '"_airbyte_ab_id",_airbyte_emitted_at,_airbyte_data') AS records,
       count(v.line_no) AS valid_records
FROM lake_lines l
LEFT JOIN (SELECT file_name, line_no FROM valid_orders UNION ALL SELECT file_name, line_no FROM valid_completions) v
  ON v.file_name = l.file_name AND v.line_no = l.line_no
GROUP BY l.file_name
"""


def lake_file_inventory(lines: DataFrame) -> DataFrame:
    """Per lake file: batch number, table, lines, header lines, records and valid records.

    One pass over the lines: each line is flagged as header, record or valid
    record and the flags are counted per file.
    """
    r = lake_records(lines, headers=True)
    return (r.groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("is_header")).alias("header_lines"),
                  F.count_if(~F.col("is_header")).alias("records"),
                  F.count_if(~F.col("is_header") & F.col("problem").isNull()).alias("valid_records"))
             .select("file_name", file_batch_id(F.col("file_name")).alias("batch_id"),
                     file_table_name(F.col("file_name")).alias("table_name"),
                     "lines", "header_lines", "records", "valid_records"))


NEXT_BATCH_ID_SQL = r"""
SELECT coalesce(max(CAST(regexp_extract(file_name, '^(\d+)_', 1) AS BIGINT)), 0) + 1 AS batch_id FROM lake_lines
"""


def next_batch_id(lines: DataFrame) -> DataFrame:
    """One row: the largest batch number of any lake file plus one (1 for an empty lake)."""
    return lines.agg((F.coalesce(F.max(file_batch_id(F.col("file_name"))), F.lit(0)) + F.lit(1))
                     .cast("long").alias("batch_id"))


LATEST_LAKE_FILE_SQL = r"""
SELECT DISTINCT file_name, CAST(regexp_extract(file_name, '^(\d+)_', 1) AS BIGINT) AS batch_id
FROM lake_lines
ORDER BY batch_id DESC, file_name DESC LIMIT 1
"""


def latest_lake_file(lines: DataFrame) -> DataFrame:
    """The file with the largest batch number, ties by the larger name; no row for an empty lake."""
    files = lines.select("file_name").distinct().select(
        "file_name", file_batch_id(F.col("file_name")).alias("batch_id"))
    return files.orderBy(F.desc_nulls_last("batch_id"), F.desc("file_name")).limit(1)


LAKE_BATCH_FRESHNESS_SQL = LAKE_RECORDS_SQL + """,
v AS (SELECT file_name, batch_id, emitted_at, ordered_at AS t FROM valid_orders
      UNION ALL SELECT file_name, batch_id, emitted_at, completed_at FROM valid_completions)
SELECT file_name, batch_id, make_timestamptz(max(emitted_at) * 1000) AS emitted_at, max(t) AS newest_record_at,
       (max(emitted_at) * 1000 - epoch_us(max(t))) / 1e6 AS lag_s
FROM v GROUP BY file_name, batch_id
"""


def lake_batch_freshness(lines: DataFrame) -> DataFrame:
    """Per file with valid records: newest emit time, newest record time and the lag between."""
    r = lake_records(lines).where(F.col("problem").isNull())
    t = F.coalesce(F.col("ordered_at"), F.col("completed_at"))
    per_file = r.groupBy("file_name", "batch_id").agg(
        F.max("emitted_at").alias("_emit_ms"), F.max(t).alias("newest_record_at"))
    return per_file.select(
        "file_name", "batch_id", F.timestamp_millis("_emit_ms").alias("emitted_at"), "newest_record_at",
        ((F.col("_emit_ms") * F.lit(1000) - F.unix_micros("newest_record_at")) / F.lit(1e6)).alias("lag_s"))


DUPLICATE_LAKE_RECORDS_SQL = LAKE_RECORDS_SQL + """,
v AS (SELECT 'orders' AS table_name, order_id, batch_id FROM valid_orders
      UNION ALL SELECT 'completed_orders', order_id, batch_id FROM valid_completions)
SELECT table_name, order_id, count(*) AS copies, list_sort(list(DISTINCT batch_id)) AS batches
FROM v GROUP BY table_name, order_id HAVING count(*) >= 2
"""


def duplicate_lake_records(lines: DataFrame) -> DataFrame:
    """Source rows landed more than once: copies and the batches that hold them."""
    r = lake_records(lines).where(F.col("problem").isNull())
    return (r.groupBy("table_name", "order_id")
             .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("batch_id")).alias("batches"))
             .where(F.col("copies") >= 2))


LAKE_SOURCE_RECONCILIATION_SQL = LAKE_RECORDS_SQL + """,
l AS (SELECT DISTINCT order_id, user_id, product_id, ordered_at FROM valid_orders),
ids AS (SELECT order_id FROM l UNION SELECT order_id FROM order_rows),
r AS (
  SELECT i.order_id,
         EXISTS (SELECT 1 FROM order_rows s WHERE s.order_id = i.order_id) AS in_source,
         EXISTS (SELECT 1 FROM l WHERE l.order_id = i.order_id) AS in_lake,
         EXISTS (SELECT 1 FROM l JOIN order_rows s ON s.order_id = l.order_id
                 WHERE l.order_id = i.order_id
                   AND (l.user_id IS DISTINCT FROM s.user_id OR l.product_id IS DISTINCT FROM s.product_id
                        OR l.ordered_at IS DISTINCT FROM s.ordered_at)) AS differs
  FROM ids i)
SELECT order_id, in_source, in_lake, differs FROM r
WHERE NOT (in_source AND in_lake) OR differs
"""


def lake_source_reconciliation(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders missing on one side, or landed in a version that differs from the source row."""
    versions = (clean_lake_orders(lines).distinct()
                .groupBy("order_id")
                .agg(F.collect_list(F.struct("user_id", "product_id", "ordered_at")).alias("_versions")))
    src = orders.select("order_id", F.struct("user_id", "product_id", "ordered_at").alias("_src"))
    j = versions.join(src, "order_id", "full_outer")
    in_source = F.col("_src").isNotNull()
    in_lake = F.col("_versions").isNotNull()
    mismatch = F.exists("_versions", lambda v: ~(
        v["user_id"].eqNullSafe(F.col("_src.user_id")) & v["product_id"].eqNullSafe(F.col("_src.product_id"))
        & v["ordered_at"].eqNullSafe(F.col("_src.ordered_at"))))
    differs = in_source & in_lake & F.coalesce(mismatch, F.lit(False))
    out = j.select("order_id", in_source.alias("in_source"), in_lake.alias("in_lake"), differs.alias("differs"))
    return out.where(~(F.col("in_source") & F.col("in_lake")) | F.col("differs"))


LAKE_PENDING_ORDERS_SQL = LAKE_RECORDS_SQL + """
SELECT DISTINCT order_id FROM valid_orders o
WHERE NOT EXISTS (SELECT 1 FROM valid_completions c WHERE c.order_id = o.order_id)
"""


def lake_pending_orders(warehouse_orders: DataFrame, warehouse_completions: DataFrame) -> DataFrame:
    """Distinct landed order ids without a landed completion, from the warehouse tables."""
    ids = warehouse_orders.select("order_id").distinct()
    return ids.join(warehouse_completions.select("order_id"), "order_id", "left_anti")


# ---------------------------------------------------------------- legacy positional route

POSITIONAL_PARSE_ORDERS_SQL = r"""
SELECT string_split(string_split(value, ',')[3], ':')[2] AS order_id,
       string_split(string_split(value, ',')[4], ':')[2] AS user_id,
       string_split(string_split(value, ',')[5], ':')[2] AS product_id,
       string_split(string_split(value, ',')[6], '""')[4] AS ordered_at
FROM lake_lines
WHERE regexp_matches(file_name, '^\d+_orders\.csv$') AND NOT (value LIKE '_%airbyte%')
"""


def positional_parse_orders(lines: DataFrame) -> DataFrame:
    """The legacy text route: order fields cut from the raw line by position, as text.

    Lines where 'airbyte' occurs from the second character on are dropped (the
    header and any data line mentioning it).  Kept for comparison with the
    parse by name; it silently misreads reordered keys and embedded commas.
    """
    kept = lines.where(F.col("file_name").rlike(r"^\d+_orders\.csv$")
                       & ~(F.locate("airbyte", F.col("value"), 2) > 0))
    v = F.col("value")
    return kept.select(
        value_after_colon(split_field(v, ",", 2)).alias("order_id"),
        value_after_colon(split_field(v, ",", 3)).alias("user_id"),
        value_after_colon(split_field(v, ",", 4)).alias("product_id"),
        quoted_value(split_field(v, ",", 5)).alias("ordered_at"))


POSITIONAL_PARSE_COMPLETIONS_SQL = r"""
SELECT string_split(string_split(value, ',')[3], ':')[2] AS order_id,
       string_split(string_split(value, ',')[4], '""')[4] AS completed_at
FROM lake_lines
WHERE regexp_matches(file_name, '^\d+_completed_orders\.csv$') AND NOT (value LIKE '_%airbyte%')
"""


def positional_parse_completions(lines: DataFrame) -> DataFrame:
    """The legacy text route for completions: order id and time cut by position, as text."""
    kept = lines.where(F.col("file_name").rlike(r"^\d+_completed_orders\.csv$")
                       & ~(F.locate("airbyte", F.col("value"), 2) > 0))
    v = F.col("value")
    return kept.select(
        value_after_colon(split_field(v, ",", 2)).alias("order_id"),
        quoted_value(split_field(v, ",", 3)).alias("completed_at"))
