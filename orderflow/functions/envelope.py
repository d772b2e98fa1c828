"""Extraction records ("envelopes") of the raw lake.

A lake file is CSV text.  Line 1 is a header; every other line is one record
of three fields: a record id, the emit time in epoch milliseconds and the
source row as a JSON object in a quoted field, inner quotes doubled.

Parsing is by field name (``from_json``), never by position, so reordered or
extra payload keys and commas inside values do not corrupt a row.  A record
that cannot become a warehouse row is flagged with a reason instead of being
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import leading_number

# The exact header line of every lake file, as the extraction tool writes it.
HEADER = '"_airbyte_ab_id",_airbyte_emitted_at,_airbyte_data'

# Table names as they appear in lake file names: <n>_orders.csv, <n>_completed_orders.csv.
ORDERS_TABLE = "orders"
COMPLETIONS_TABLE = "completed_orders"

_RECORD_SCHEMA = "record_id STRING, emitted_at STRING, payload STRING, _extra STRING"
# Doubled quotes escape a quote inside a quoted field.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Payload fields by table.  Only the keys a table uses are typed, so extra keys never matter.
_PAYLOADS = {
    ORDERS_TABLE: "order_id BIGINT, user_id BIGINT, product_id BIGINT, orderedAt STRING, status STRING",
    COMPLETIONS_TABLE: "order_id BIGINT, completedAt STRING, status STRING",
}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An ISO-8601 date and time with seconds, optional fraction and a zone designator.
_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def file_batch_id(file_name) -> Column:
    """Batch number of a lake file: the leading decimal number of its name."""
    return leading_number(file_name)


def file_table_name(file_name) -> Column:
    """Table of a lake file: its name without the batch number, underscore and '.csv'."""
    return F.regexp_extract(file_name, r"^\d+_(.*?)(\.csv)?$", 1)


def is_header(value) -> Column:
    """True only for the exact header text; data lines mentioning the tool stay records."""
    return value == F.lit(HEADER)


def split_record(value) -> Column:
    """The CSV fields of one record line as struct<record_id, emitted_at, payload, _extra> (text).

    Select it into its own column and read the fields in a later projection
    (``record_fields``), so the line is split once.
    """
    return F.from_csv(value, _RECORD_SCHEMA, _CSV_OPTIONS)


def record_fields(rec) -> list[Column]:
    """record_id, emitted_at (bigint), payload and fields_ok of a ``split_record`` column."""
    return [rec["record_id"].alias("record_id"),
            rec["emitted_at"].try_cast("long").alias("emitted_at"),
            rec["payload"].alias("payload"),
            (rec["payload"].isNotNull() & rec["_extra"].isNull()).alias("fields_ok")]


def payload_json(payload, table: str) -> Column:
    """The payload of a record of ``table``, parsed once by key name; missing and wrongly typed keys are null.

    The JSON parser stops after the first value and ignores what follows.  The
    payload is therefore parsed as the first item of an array that ends with a
    mark: only a single JSON value leaves exactly two items, the mark last.
    """
    return F.from_json(F.concat(F.lit("["), payload, F.lit(',{"_end":true}]')),
                       f"ARRAY<STRUCT<{_PAYLOADS[table]}, _end BOOLEAN>>", _JSON_OPTIONS)


def payload_problem(table, payload, j, instant) -> Column:
    """Null for a valid record, else a short reason.

    ``j`` has the fields of the parsed payload and ``is_json``, whether it is a
    single JSON value; ``instant`` is the parsed cursor time of the record's
    table (orderedAt or completedAt).
    """
    is_orders = table == F.lit(ORDERS_TABLE)
    return (F.when(payload.isNull(), F.lit("missing_payload"))
             .when(~payload.rlike(r"^\s*\{"), F.lit("not_json_object"))
             .when(~j["is_json"], F.lit("malformed_json"))
             .when(j["order_id"].isNull(), F.lit("bad_order_id"))
             .when(is_orders & j["user_id"].isNull(), F.lit("bad_user_id"))
             .when(is_orders & j["product_id"].isNull(), F.lit("bad_product_id"))
             .when(instant.isNull(), F.when(is_orders, F.lit("bad_ordered_at")).otherwise(F.lit("bad_completed_at"))))


def parse_instant(text) -> Column:
    """An ISO-8601 instant text as a timestamp; null unless it has a date, a time and a zone."""
    return F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))


def format_instant(ts) -> Column:
    """A timestamp as ISO-8601 text with six fraction digits and 'Z' (session zone UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def order_payload_json(order_id, user_id, product_id, ordered_at, status) -> Column:
    """The order row as compact JSON text, keys in source order, nulls written as null."""
    return F.to_json(
        F.struct(
            order_id.alias("order_id"),
            user_id.alias("user_id"),
            product_id.alias("product_id"),
            format_instant(ordered_at).alias("orderedAt"),
            status.alias("status"),
        ),
        {"ignoreNullFields": "false"},
    )


def completion_payload_json(order_id, completed_at, status) -> Column:
    """The completion row as compact JSON text."""
    return F.to_json(
        F.struct(
            order_id.alias("order_id"),
            format_instant(completed_at).alias("completedAt"),
            status.alias("status"),
        ),
        {"ignoreNullFields": "false"},
    )


def record_uuid(*parts) -> Column:
    """A name-based (MD5, version 3) UUID of the given parts.

    Deterministic, so a retried task or a retried batch writes the same ids.
    """
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    variant = F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def record_line(record_id, emitted_at, payload) -> Column:
    """One CSV record line: id, emit time and the payload quoted with inner quotes doubled."""
    return F.concat(
        record_id, F.lit(","), emitted_at.cast("string"), F.lit(',"'),
        F.replace(payload, F.lit('"'), F.lit('""')), F.lit('"'),
    )
