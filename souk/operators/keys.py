"""Stable surrogate keys and type-1 dimension merges.

New members are numbered densely after the current largest key, in natural
key order.  A global ``row_number`` would sort every new member in one task,
so the members are split into key-range buckets instead: the per-bucket counts
(a table with one row per bucket) are prefix-summed into offsets and each
bucket is numbered in its own task.  The buckets are a pure function of the
natural key, so a recomputed task numbers exactly the same rows the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000


def rank_bucket(members: DataFrame, natural_key: str, buckets: int) -> Column:
    """Number of the key range a member falls into, the ranges holding about equally many members.

    Ranges are cut by rank, not by width, so a few far-off keys do not leave all
    others in one range.
    """
    if buckets == 1:
        return F.lit(0)
    shares = [k / buckets for k in range(1, buckets)]
    cuts = members.agg(F.percentile_approx(natural_key, shares, 100 * buckets)).first()[0] or []
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col(natural_key)))


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    key: str,
    start_after: int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... to members in natural-key order."""
    n = members.count()
    buckets = max(1, -(-n // rows_per_bucket))
    tagged = members.withColumn("__bucket", rank_bucket(members, natural_key, buckets))
    counts = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        (
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
        ).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "__bucket").withColumn(
        key,
        (
            F.lit(int(start_after))
            + F.col("__offset")
            + F.row_number().over(Window.partitionBy("__bucket").orderBy(natural_key))
        ).cast("bigint"),
    )
    return numbered.select(key, *members.columns)


def merge_dimension(
    previous: DataFrame | None, source: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Type-1 upsert of a cleaned source into the previous dimension.

    Members present in the source keep their key and take every source
    attribute, nulls included (sides are chosen by a presence flag, not by
    ``coalesce``).  Members missing from the source stay as they were.  New
    members get keys above the largest key ever given.
    """
    attrs = [c for c in source.columns if c != natural_key]
    if previous is None:
        return assign_surrogate_keys(source, natural_key, key, 0)
    last_key = previous.agg(F.max(key)).first()[0] or 0
    src = source.withColumn("__in", F.lit(True))
    joined = previous.alias("p").join(src.alias("s"), natural_key, "full_outer")
    pick = [
        F.when(F.col("s.__in"), F.col(f"s.{c}")).otherwise(F.col(f"p.{c}")).alias(c) for c in attrs
    ]
    existing = joined.where(F.col(f"p.{key}").isNotNull()).select(
        F.col(f"p.{key}").alias(key), F.col(natural_key), *pick
    )
    fresh = joined.where(F.col(f"p.{key}").isNull()).select(
        F.col(natural_key), *[F.col(f"s.{c}").alias(c) for c in attrs]
    )
    fresh_keyed = assign_surrogate_keys(fresh, natural_key, key, last_key)
    return existing.unionByName(fresh_keyed)
