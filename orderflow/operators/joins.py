"""Joins against dimension tables whose size is checked before broadcasting.

A broadcast join avoids shuffling the large side, which also avoids the skew
of a hot key (one product or member can hold a third of all rows).  It is
only safe for a side of bounded size, so the size is counted first (reading at
most ``max_rows + 1`` rows); beyond the bound the join falls back to a
shuffle join, where adaptive execution splits skewed partitions.

The count runs the small side's plan, so it is meant for stored dimension
tables (a limited scan).  Small sets derived from large inputs are joined
plainly: adaptive execution measures them after their shuffle and switches
to a broadcast join at run time, without computing them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows up to which a broadcast is used (a few MB for id/label tables).
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts no more than max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large ``fact`` to ``dim``, broadcasting ``dim`` only if its size is bounded."""
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def dimension_keys(dim: DataFrame, dim_key: str, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS):
    """The non-null keys of a stored dimension as column ``key``, and whether they fit a broadcast."""
    keys = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull())
    return keys, fits_broadcast(keys, max_rows)


def key_flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ``key`` values with a constant true ``flag`` column, for existence tests."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
