"""Seeded, portable orderings.

Random picks and shuffled ids sort by the lowercase hex MD5 of
``'<seed>:<part>:...'``.  Unlike ``rand(seed)`` the result does not depend on
how the data is partitioned, and any SQL engine with ``md5`` gives the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, *parts) -> Column:
    """Lowercase hex MD5 of the UTF-8 text '<seed>:<part1>:<part2>...'."""
    cols = [F.lit(str(int(seed)))]
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        cols.append(c.cast("string"))
    return F.md5(F.concat_ws(":", *cols))
