"""Repeatable random draws as column expressions.

A draw is a pure function of (seed, field name, row ids): the first 8 hex
digits of ``md5("seed:field:id...")`` read as an integer over 2**32, uniform in
[0, 1).  Rows therefore get the same values whatever the partitioning, on any
cluster, and a recomputed task draws exactly what the lost one drew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, field: str, *ids: str | Column) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[F.col(i) if isinstance(i, str) else i for i in ids])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def whole(seed: int, field: str, lo: int, hi: int, *ids: str | Column) -> Column:
    """A whole number from lo to hi, both included."""
    return (F.lit(lo) + F.floor(uniform(seed, field, *ids) * F.lit(hi - lo + 1))).cast("bigint")


def pick(seed: int, field: str, count: Column | int, *ids: str | Column) -> Column:
    """An index from 1 to count, uniform."""
    n = count if isinstance(count, Column) else F.lit(count)
    return (F.lit(1) + F.floor(uniform(seed, field, *ids) * n)).cast("bigint")
