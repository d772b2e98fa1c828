"""Text column expressions, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digit_key(c) -> Column:
    """Keep only the ASCII digits 0-9 of a key, in order ('item-007' -> '007').

    Signs, letters and other Unicode digits are removed; null stays null and
    a key without digits becomes ''.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def strip_white_space(c) -> Column:
    """Strip leading and trailing characters with the Unicode White_Space property.

    ``trim`` only removes ASCII spaces; this also removes tabs, no-break
    (U+00A0) and ideographic (U+3000) spaces.  Inner text is unchanged.
    """
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def split_field(c, sep: str, index: int) -> Column:
    """Zero-based field ``index`` of ``c`` split on the literal ``sep``; null if missing."""
    return F.get(F.split(_col(c), _literal_pattern(sep)), F.lit(index))


def value_after_colon(c) -> Column:
    """Item 1 of a split on ':' (the value of a ``"name":value`` fragment)."""
    return split_field(c, ":", 1)


def quoted_value(c) -> Column:
    """Item 3 of a split on two double quotes (text between doubled CSV quotes)."""
    return split_field(c, '""', 3)


def leading_number(c) -> Column:
    """The leading decimal number of a text as a long ('12_orders.csv' -> 12)."""
    return F.regexp_extract(_col(c), r"^(\d+)", 1).try_cast("long")


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
