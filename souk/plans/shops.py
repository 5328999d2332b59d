"""What shops are owed, how fast their lines arrive, and which lines a refresh leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.cleaning import month_start
from souk.plans.warehouse import LazyWarehouse, Warehouse, line_amount

AWAITING_PAYMENT, PAID = 1, 2
NOT_SHIPPED, DELIVERED = 1, 3
MICROS_PER_HOUR = 3_600_000_000


def order_shares(w: Warehouse | LazyWarehouse) -> DataFrame:
    """Each paid order's net total in cents, split over its shops by line value: (ord_id, order_date, shop_id, cents).

    A share is cut towards zero; the cents left over go one each to the first shops by id.
    Shops whose lines are worth nothing take no part, and an order without others keeps its
    total under no shop.  All steps after the join work on rows dealt out by order.
    """
    cents = (F.col("total_amount") - F.col("total_discount")) * 100
    paid = w.fact_order.where(F.col("pay_stat_id") == PAID).select("ord_id", "order_date", cents.cast("decimal(15,0)").alias("net"))
    worth = w.fact_order_line.groupBy("ord_id", "shop_key").agg((F.sum("line_amount") * 100).cast("decimal(20,0)").alias("weight"))
    weights = worth.where("weight > 0").join(w.dim_shop.select("shop_key", "shop_id"), "shop_key")
    order = Window.partitionBy("ord_id")
    shares = paid.join(weights, "ord_id", "left").withColumn("all", F.sum("weight").over(order))
    shares = shares.withColumn("share", F.expr("net * weight div `all`"))
    shares = shares.withColumn("left", F.col("net").cast("long") - F.sum("share").over(order))
    place = F.row_number().over(order.orderBy("shop_id"))
    extra = F.when(place <= F.abs("left"), F.signum("left").cast("long")).otherwise(0)
    return shares.select("ord_id", "order_date", "shop_id", F.coalesce(F.col("share") + extra, F.col("net").cast("long")).alias("cents"))


def shop_settlement(w: Warehouse | LazyWarehouse) -> DataFrame:
    """Amount due to each shop and order month; each month adds up to its paid orders' net totals."""
    return order_shares(w).groupBy("shop_id", month_start("order_date").alias("month_start")).agg(
        F.count("*").alias("orders"),
        (F.sum(F.col("cents").cast("decimal(25,0)")) / 100).cast("decimal(23,2)").alias("amount_due"),
    )


def delivery_times(w: Warehouse | LazyWarehouse, changes: DataFrame) -> DataFrame:
    """Each paid line with its first delivery at or after the order: (ord_id, seq, shop_key, prd_key, order_date, micros).

    ``micros`` is the time from order to delivery in microseconds, null if there was none.
    """
    orders = w.fact_order.where(F.col("pay_stat_id") == PAID).select("ord_id")
    lines = w.fact_order_line.join(orders, "ord_id", "left_semi").select("ord_id", "seq", "shop_key", "prd_key", "order_date")
    arrived = changes.where(F.col("shp_stat_id") == DELIVERED).select("ord_id", "seq", "changed_at").distinct()
    dated = lines.select("ord_id", "seq", F.col("order_date").alias("ordered"))
    first = (
        arrived.join(dated, ["ord_id", "seq"]).where("changed_at >= ordered")
        .groupBy("ord_id", "seq").agg(F.min("changed_at").alias("delivered"))
    )
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return lines.join(first, ["ord_id", "seq"], "left").select(*lines.columns, (micros("delivered") - micros("order_date")).alias("micros"))


def ranked_values(values: DataFrame, key: str, value: str, ranks: dict[str, Column], width: int) -> DataFrame:
    """The values at given ranks of each key's sorted values: one row for each key, a column for each rank.

    ``ranks`` are expressions over ``n``, the number of the key's values, from 1.  Values
    are first counted in stretches of ``width``; only the stretch that holds a rank is then
    sorted, and equal values count as one row, so no task sorts all values of a key.
    """
    stretch = F.floor(F.col(value) / width).alias("stretch")
    counts = values.groupBy(key, stretch).agg(F.count("*").alias("n_here"))
    sofar = Window.partitionBy(key).orderBy("stretch")
    counts = counts.select(
        key, "stretch", "n_here", F.sum("n_here").over(sofar).alias("upto"), F.sum("n_here").over(Window.partitionBy(key)).alias("n")
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")) for name, rank in ranks.items()]))
    hits = counts.withColumn("w", wanted).where("w.rank > upto - n_here AND w.rank <= upto")
    hits = hits.select(key, "stretch", "w.name", (F.col("w.rank") - F.col("upto") + F.col("n_here")).alias("place"))
    distinct = values.select(key, stretch, value).groupBy(key, "stretch", value).agg(F.count("*").alias("n_equal"))
    inside = distinct.join(hits.select(key, "stretch").distinct(), [key, "stretch"], "left_semi")
    inside = inside.withColumn("last", F.sum("n_equal").over(Window.partitionBy(key, "stretch").orderBy(value)))
    found = inside.join(hits, [key, "stretch"]).where("place > last - n_equal AND place <= last")
    return found.groupBy(key).agg(*[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in ranks])


def shop_fulfilment_time(w: Warehouse | LazyWarehouse, changes: DataFrame) -> DataFrame:
    """Hours from order to delivery of each shop's paid lines: mean, median and the time nine in ten lines keep."""
    times = delivery_times(w, changes).join(w.dim_shop.select("shop_key", "shop_id"), "shop_key").select("shop_id", "micros")
    totals = times.groupBy("shop_id").agg(
        F.count("*").alias("paid_lines"), F.count("micros").alias("delivered_lines"), (F.avg("micros") / MICROS_PER_HOUR).alias("mean_hours")
    )
    n = F.col("n")
    ranks = {"low": F.floor((n + 1) / 2), "high": F.floor(n / 2) + 1, "p90": F.floor((9 * n + 9) / 10)}
    middle = ranked_values(times.where("micros IS NOT NULL"), "shop_id", "micros", ranks, MICROS_PER_HOUR)
    return totals.join(middle, "shop_id", "left").select(
        "shop_id",
        "paid_lines",
        "delivered_lines",
        "mean_hours",
        ((F.col("low") + F.col("high")) / 2 / MICROS_PER_HOUR).alias("median_hours"),
        (F.col("p90") / MICROS_PER_HOUR).alias("p90_hours"),
    )


def stock_reservation(w: Warehouse | LazyWarehouse) -> DataFrame:
    """Each open line with the quantity that its product's stock leaves for it, oldest orders first.

    What earlier lines take is the total of all earlier days plus that of the day so far;
    each day's lines are sorted by themselves, so a best-selling product does not end up in
    one task.  Lines without a date come last.
    """
    awaited = w.fact_order.where(F.col("pay_stat_id").isin(AWAITING_PAYMENT, PAID)).select("ord_id")
    open_lines = (
        w.fact_order_line.where(F.col("shp_stat_id") == NOT_SHIPPED)
        .join(awaited, "ord_id", "left_semi")
        .select("ord_id", "seq", "shop_key", "prd_key", "qty", "order_date", F.to_date("order_date").alias("day"))
        .withColumn("day", F.coalesce("day", F.lit("9999-12-31").cast("date")))
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = open_lines.groupBy("prd_key", "day").agg(F.sum("qty").alias("taken"))
    earlier_days = F.sum("taken").over(before.partitionBy("prd_key").orderBy("day"))
    earlier = days.select("prd_key", "day", F.coalesce(earlier_days, F.lit(0)).alias("earlier_days"))
    same_day = F.sum("qty").over(before.partitionBy("prd_key", "day").orderBy("order_date", "ord_id", "seq"))
    products = w.dim_product.select("prd_key", "prd_id", "stock")
    queued = open_lines.withColumn("same_day", F.coalesce(same_day, F.lit(0))).join(earlier, ["prd_key", "day"]).join(products, "prd_key")
    left = F.col("stock") - F.col("earlier_days") - F.col("same_day")
    reserved = F.greatest(F.lit(0), F.least(F.col("qty"), left)).cast("decimal(18,4)")
    return (
        queued.join(w.dim_shop.select("shop_key", "shop_id"), "shop_key")
        .withColumn("reserved", reserved)
        .select(
            "ord_id", "seq", "shop_id", "prd_id", "qty", "reserved",
            F.min(F.col("reserved") == F.col("qty")).over(Window.partitionBy("ord_id")).alias("order_ready"),
        )
    )


def refresh_line_rejects(ord_dtl: DataFrame, order_header: DataFrame, product: DataFrame, shop: DataFrame) -> DataFrame:
    """Every distinct order line that the line fact leaves out, how often it occurs, why, and its amount.

    Lines are dealt out by order once; counting copies, finding clashes and looking up
    orders all reuse that.
    """
    copies = ord_dtl.repartition("ord_id").groupBy(*ord_dtl.columns).agg(F.count("*").alias("copies"))
    lines = copies.withColumn("versions", F.count("*").over(Window.partitionBy("ord_id", "seq")))
    orders = order_header.select("ord_id", F.lit(True).alias("has_order")).distinct()
    shops = shop.select("shop_id", F.lit(True).alias("has_shop")).distinct()
    products = product.select("prd_id", "shop_id").distinct().join(shops, "shop_id", "left").select("prd_id", F.lit(True).alias("has_product"), "has_shop")
    found = lines.join(orders, "ord_id", "left").join(products, "prd_id", "left")
    reason = (
        F.when(F.col("versions") > 1, "clash")
        .when(F.col("has_order").isNull(), "order")
        .when(F.col("has_product").isNull(), "product")
        .when(F.col("has_shop").isNull(), "shop")
    )
    return found.select(
        "ord_id", "seq", "prd_id", "copies", reason.alias("reason"), line_amount().cast("decimal(38,2)").alias("line_amount")
    ).where("reason IS NOT NULL")
