"""Partitioning helpers."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

# Rows that one task sorts or removes repeats from.
ROWS_PER_PART = 500_000


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cores when the scan yields fewer partitions than cores.

    Parsing and decoding are CPU-bound; a dataset stored as a few large row
    groups would otherwise be parsed by a few tasks.  Inputs that already have
    enough partitions (any large lake or topic dump) are left as they are, with
    no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def parts_for(df: DataFrame) -> int:
    """Partitions that give each task at most about ``ROWS_PER_PART`` of the rows, which are counted.

    Tasks that sort or group the rows then need the same memory for a table of
    any size.  There are never fewer partitions than cores.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / ROWS_PER_PART))
