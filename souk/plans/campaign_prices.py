"""One campaign price for each product at any moment, from the best campaign running then.

The starts and ends of a product's campaigns cut time into segments, numbered in order.
To find each segment's best campaign without pairing every segment with every campaign,
the segments are the leaves of a binary tree: a campaign enters the few nodes that make
up its stretch exactly, each node keeps its best campaign, and a segment takes the best
one among the nodes above it.  Work grows with the number of campaigns times its
logarithm, however many overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.warehouse import LazyWarehouse, Warehouse

LEVELS = 32  # enough for four billion segments of one product


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def covering_nodes(first: Column, after: Column) -> Column:
    """The tree nodes, as (level, node), that make up the segments from ``first`` to before ``after``."""

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("long")
        low, high = F.ceil(first / size), F.floor(after / size)
        nodes = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
        return F.when(low < high, F.transform(F.array_compact(nodes), lambda node: F.struct(level.alias("level"), node.alias("node"))))

    return F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at_level)))


def best_stretches(runs: DataFrame) -> DataFrame:
    """Who wins when: (prd_id, start, end, cmp_id, discount) for each unbroken stretch with one winner.

    ``runs`` has (prd_id, cmp_id, discount, start, end) with whole numbers as times, ends
    excluded.  The highest discount wins, then the lowest cmp_id.
    """
    product = Window.partitionBy("prd_id").orderBy("at")
    edges = runs.select("prd_id", F.explode(F.array("start", "end")).alias("at")).distinct()
    edges = edges.select("prd_id", "at", (F.row_number().over(product) - 1).cast("long").alias("place"), F.lead("at").over(product).alias("next"))
    placed = (
        runs.join(edges.select("prd_id", F.col("at").alias("start"), F.col("place").alias("first")), ["prd_id", "start"])
        .join(edges.select("prd_id", F.col("at").alias("end"), F.col("place").alias("after")), ["prd_id", "end"])
    )
    entered = placed.select("prd_id", F.explode(covering_nodes(F.col("first"), F.col("after"))).alias("n"), F.struct("discount", -F.col("cmp_id")).alias("rank"))
    nodes = entered.groupBy("prd_id", "n.level", "n.node").agg(F.max("rank").alias("rank"))
    above = F.transform(
        F.sequence(F.lit(0), F.lit(LEVELS)),
        lambda level: F.struct(level.alias("level"), F.floor(F.col("place") / F.pow(F.lit(2), level).cast("long")).alias("node")),
    )
    segments = edges.where("next IS NOT NULL").select("prd_id", "at", "next", F.explode(above).alias("n")).select("prd_id", "at", "next", "n.*")
    winners = segments.join(nodes, ["prd_id", "level", "node"]).groupBy("prd_id", "at", "next").agg(F.max("rank").alias("rank"))
    carries_on = (F.lag("next").over(product) == F.col("at")) & (F.lag("rank").over(product) == F.col("rank"))
    turns = winners.withColumn("fresh", F.when(carries_on, 0).otherwise(1)).withColumn("stretch", F.sum("fresh").over(product))
    joined = turns.groupBy("prd_id", "stretch").agg(F.min("at").alias("start"), F.max("next").alias("end"), F.first("rank").alias("rank"))
    return joined.select("prd_id", "start", "end", (-F.col("rank.col2")).alias("cmp_id"), F.col("rank.discount").alias("discount"))


def campaign_price_calendar(w: Warehouse | LazyWarehouse) -> DataFrame:
    """Each product's campaign price over time; moments without a running campaign have no row."""
    runs = (
        w.campaign_bridge.select("cmp_id", "prd_id").distinct()
        .join(w.dim_campaign.where("start_date <= end_date").select("cmp_id", "discount", "start_date", "end_date"), "cmp_id")
        .select("prd_id", "cmp_id", "discount", _micros("start_date").alias("start"), (_micros("end_date") + 1).alias("end"))
    )
    price = F.greatest(F.lit(0), F.round(F.col("price") * (100 - F.col("discount")) / 100, 2)).cast("decimal(12,2)")
    moment = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    return best_stretches(runs).join(w.dim_product.select("prd_id", "price"), "prd_id").select(
        "prd_id", moment(F.col("start")).alias("valid_from"), moment(F.col("end") - 1).alias("valid_to"), "cmp_id", "discount", price.alias("campaign_price")
    )
