"""When a new order line will arrive, learned from past deliveries.

Times from order to delivery spread by factors, not by hours, so the model works on their
logarithms: a common level, what a shop adds to it and what a product adds to that.  A shop
or product with few deliveries is drawn towards the level above it, by as much as the
scatter within groups outweighs the differences between them; one without any has just that
level.  The deviations that remain give the median and the time that nine in ten lines keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.plans.shops import MICROS_PER_HOUR, PAID, delivery_times
from souk.plans.warehouse import LazyWarehouse, Warehouse

#: Lines ordered so shortly before are left out, since only the quick ones have arrived.
SETTLED_DAYS = 14
#: What to expect before anything was ever delivered: three days, and a week to promise.
FIRST_HOURS, FIRST_PROMISE = 72.0, 168.0
SHORTEST_HOURS = 1 / 60


def past_deliveries(w: Warehouse | LazyWarehouse, changes: DataFrame, as_of: str) -> DataFrame:
    """(shop_key, prd_key, log_hours) of the paid lines delivered before ``as_of``."""
    now = F.lit(as_of).cast("timestamp_ntz")
    settled = F.col("order_date") < now - F.expr(f"INTERVAL {SETTLED_DAYS} DAYS")
    times = delivery_times(w, changes.where(F.col("changed_at") < now)).where(settled & F.col("micros").isNotNull())
    return times.select("shop_key", "prd_key", F.log1p(F.col("micros") / MICROS_PER_HOUR).alias("log_hours"))


def drawn_in(groups: DataFrame, scatter: float) -> Column:
    """Each group's mean deviation, drawn towards 0; ``groups`` has a row each with ``n`` and the sum ``off``."""
    spread, count, rows = groups.agg(F.sum(F.col("off") * F.col("off") / F.col("n")), F.count("*"), F.sum("n")).first()
    between = ((spread or 0.0) - count * scatter) / (rows or 1)
    return F.col("off") / (F.col("n") + scatter / between) if between > 0 else F.lit(0.0)


def delivery_estimates(w: Warehouse | LazyWarehouse, deliveries: DataFrame, as_of: str) -> DataFrame:
    """Expected and promised hours to delivery of each paid line ordered at or after ``as_of``.

    ``deliveries`` come from ``past_deliveries`` and are read twice, so they are best stored.
    Both times are positive and never null, and the promise is never the shorter one.
    """
    value = F.col("log_hours")
    products = deliveries.groupBy("shop_key", "prd_key").agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.sum(value * value).alias("squares"))
    rows, groups, total, within = products.agg(
        F.sum("n"), F.count("*"), F.sum("total"), F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("n"))
    ).first()
    level = total / rows if rows else 0.0
    scatter = max(within, 0.0) / max(rows - groups, 1) if rows else 0.0

    products = products.withColumn("off", F.col("total") - level * F.col("n"))
    shops = products.groupBy("shop_key").agg(F.sum("n").alias("n"), F.sum("off").alias("off"))
    shops = shops.select("shop_key", drawn_in(shops, scatter).alias("shop_adds"))
    products = products.join(shops, "shop_key").withColumn("off", F.col("off") - F.col("shop_adds") * F.col("n"))
    products = products.select("prd_key", drawn_in(products, scatter).alias("product_adds"))

    def placed(lines: DataFrame) -> DataFrame:
        adds = F.coalesce("shop_adds", F.lit(0.0)) + F.coalesce("product_adds", F.lit(0.0))
        return lines.join(shops, "shop_key", "left").join(products, "prd_key", "left").withColumn("log_expected", level + adds)

    middle, most = placed(deliveries).agg(F.percentile_approx(value - F.col("log_expected"), [0.5, 0.9], 10_000)).first()[0] or (None, None)
    hours = lambda off, first: F.lit(first) if off is None else F.greatest(F.expm1(F.col("log_expected") + off), F.lit(SHORTEST_HOURS))
    paid = w.fact_order.where(F.col("pay_stat_id") == PAID).select("ord_id")
    new = w.fact_order_line.where(F.col("order_date") >= F.lit(as_of).cast("timestamp_ntz")).join(paid, "ord_id", "left_semi")
    return placed(new.select("ord_id", "seq", "shop_key", "prd_key")).select(
        "ord_id", "seq", hours(middle, FIRST_HOURS).alias("expected_hours"), hours(most, FIRST_PROMISE).alias("promise_hours")
    )
