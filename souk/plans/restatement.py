"""How each month's sales moved after it was first closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.cleaning import clean_money, month_start


def next_closing(c: str | Column) -> Column:
    """The first moment of a month after a time, as a date."""
    return F.add_months(month_start(c), 1)


def order_versions(order_header: DataFrame) -> DataFrame:
    """Each version of a dated order with the closings at which it counts: from ``first`` to before ``after`` (null: open).

    An order is known from its earliest entry on.  Its first version counts until the next
    one replaces it, even at closings before its own last change.
    """
    rows = order_header.select("ord_id", "updated_at", "created_at", "order_date", "total_amount", "total_discount")
    rows = rows.repartition("ord_id").dropDuplicates(["ord_id", "updated_at"])
    order = Window.partitionBy("ord_id")
    entered, turn = F.min("created_at").over(order), order.orderBy("updated_at")
    start = F.when(F.row_number().over(turn) == 1, entered).otherwise(F.greatest(entered, F.col("updated_at")))
    end = F.greatest(entered, F.lead("updated_at").over(turn))
    replaced = F.lead("updated_at").over(turn).isNotNull()
    month = month_start("order_date")
    return (
        rows.select(
            month.alias("month_start"),
            F.greatest(next_closing(start), next_closing(month)).alias("first"),
            F.when(replaced, F.greatest(next_closing(end), next_closing(month))).alias("after"),
            (clean_money("total_amount") - clean_money("total_discount")).alias("net"),
        )
        .where("month_start IS NOT NULL AND (after IS NULL OR first < after)")
    )


def sales_restatement(order_header: DataFrame, as_of: str) -> DataFrame:
    """Orders and net sales of each order month as known at each later closing up to ``as_of``, and what changed since the one before.

    A version adds its amount at the first closing that counts it and takes it back at the
    first that does not, so an order costs no more rows the longer it is known; running
    totals are taken over the few closings of each month.
    """
    versions = order_versions(order_header)
    steps = F.array(
        F.struct(F.col("first").alias("closing"), F.lit(1).alias("sign")), F.struct(F.col("after").alias("closing"), F.lit(-1).alias("sign"))
    )
    moves = versions.select("month_start", "net", F.explode(steps).alias("step")).where("step.closing IS NOT NULL")
    moves = moves.groupBy("month_start", "step.closing").agg(
        F.sum("step.sign").alias("orders"), F.sum(F.col("net") * F.col("step.sign")).alias("net")
    )
    last = month_start(F.lit(as_of))
    months = moves.select("month_start").distinct().where(next_closing("month_start") <= last)
    closings = months.select("month_start", F.explode(F.sequence(next_closing("month_start"), last, F.expr("INTERVAL 1 MONTH"))).alias("closing"))
    month = Window.partitionBy("month_start").orderBy("closing")
    known = closings.join(moves, ["month_start", "closing"], "left").select(
        "month_start",
        "closing",
        F.sum("orders").over(month).cast("long").alias("order_count"),
        F.sum("net").over(month).cast("decimal(23,2)").alias("net_amount"),
    )
    change = F.col("net_amount") - F.lag("net_amount").over(month)
    return known.where("order_count > 0").withColumn("change", change.cast("decimal(24,2)"))
