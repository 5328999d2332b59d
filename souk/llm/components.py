"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.session import new_job_dir


def stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """The frame written to shared storage and read back, which cuts its lineage."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component_id), for ids with any link.

    ``links`` has columns ``a`` and ``b``; direction, repeats and loops do not
    matter.  Each round hangs every node's larger neighbours, then its smaller
    ones, onto the smallest node near it; the number of rounds grows with the
    logarithm of the longest chain.  Only aggregations and joins on the link table
    are used, and each round's table goes to shared storage.
    """
    folder = new_job_dir(spark, "components")
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, turn = stored(down, folder, "links"), None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = stored(small, folder, f"round{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        before, turn = now, turn + 1
