"""BI reports over the warehouse (and two over the operational tables).

Reports return lazy DataFrames; nothing is collected.  Lookups are fixed-size
tables and are broadcast; the calendar holds one row per day of the order
history.  Spark broadcasts dimensions
that turn out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.cleaning import day_cutoff, month_start
from souk.plans.warehouse import Warehouse
from souk.sources.specs import PERIODS


def between(df: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Rows with order_date from ``start`` on and before ``end``, where given.

    Facts read from a published run carry the ``order_month`` partition
    column; the matching month predicates let the scan skip other months,
    which a filter on the time alone does not do.
    """
    months = "order_month" in df.columns
    if start is not None:
        df = df.where(F.col("order_date") >= start)
        df = df.where(F.col("order_month") >= month_start(start)) if months else df
    if end is not None:
        df = df.where(F.col("order_date") < end)
        df = df.where(F.col("order_month") <= month_start(end)) if months else df
    return df


def since(df: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows of the last ``days`` days before ``as_of`` and all later ones."""
    return between(df, day_cutoff(as_of, days))


def _names(df: DataFrame, id_col: str, out: str) -> DataFrame:
    return F.broadcast(df.select(F.col(id_col), F.col("name").alias(out)))


def _product_attrs(w: Warehouse) -> DataFrame:
    """Product dimension with its category and type names (category from the product)."""
    return (
        w.dim_product.select(
            "prd_key", "prd_id", "prd_name", "description", "cat_id", "prd_type_id",
            F.col("price").alias("list_price"), F.col("discount").alias("prd_discount"),
        )
        .join(_names(w.category, "cat_id", "cat_name"), "cat_id", "left")
        .join(_names(w.prd_type, "prd_type_id", "prd_type_name"), "prd_type_id", "left")
    )


def _enriched_lines(w: Warehouse, lines: DataFrame) -> DataFrame:
    """Lines with their order, product, shop and status attributes (left matches)."""
    orders = w.fact_order.select("ord_id", "pay_stat_id", "total_amount", "total_discount")
    shops = w.dim_shop.select("shop_key", "shop_id", "shop_name", "rating_avg")
    return (
        lines.join(orders, "ord_id")
        .join(_product_attrs(w), "prd_key", "left")
        .join(shops, "shop_key", "left")
        .join(_names(w.pay_stat, "pay_stat_id", "pay_stat_name"), "pay_stat_id", "left")
        .join(_names(w.shp_stat, "shp_stat_id", "shp_stat_name"), "shp_stat_id", "left")
    )


ORDER_LINE_FLAT_COLUMNS = [
    "order_date_key", "date_value", "month_num", "month_name", "quarter_num", "year_num", "is_weekend",
    "cat_id", "cat_name", "comment_text", "description", "line_amount", "line_discount", "list_price",
    "ord_id", "order_date", "pay_stat_id", "pay_stat_name", "prd_discount", "prd_id", "prd_key",
    "prd_name", "prd_type_id", "prd_type_name", "qty", "rating", "rating_avg", "seq", "shop_id",
    "shop_key", "shop_name", "shp_stat_id", "shp_stat_name", "total_amount", "total_discount",
    "unit_price", "usr_id",
]


def order_line_flat(w: Warehouse) -> DataFrame:
    """Every order line with calendar, product, shop, lookup and order attributes.

    ``list_price`` here is the line's qty x unit_price, unrounded; the order
    totals repeat on each of its lines.
    """
    cal = F.broadcast(
        w.dim_date.select(
            F.col("date_key").alias("order_date_key"), "date_value", "month_num", "month_name",
            "quarter_num", "year_num", "is_weekend",
        )
    )
    e = _enriched_lines(w, w.fact_order_line).drop("list_price").join(cal, "order_date_key", "left")
    return e.select(
        *[
            (F.col("qty") * F.col("unit_price")).alias("list_price") if c == "list_price"
            else F.col("discount").alias("line_discount") if c == "line_discount"
            else F.col(c)
            for c in ORDER_LINE_FLAT_COLUMNS
        ]
    )


def campaign_products(w: Warehouse) -> DataFrame:
    """Each campaign with each of its products (through the bridge)."""
    cmp = w.dim_campaign.select(
        "cmp_id", "cmp_name", F.col("discount").alias("cmp_discount"), "start_date", "end_date", "period_id"
    )
    prd = w.dim_product.select("prd_id", "prd_key", "prd_name", "cat_id", "prd_type_id")
    return (
        w.campaign_bridge.join(cmp, "cmp_id")
        .join(prd, "prd_id")
        .select(
            "cmp_id", "cmp_name", "cmp_discount", "start_date", "end_date", "period_id",
            "prd_key", "prd_id", "prd_name", "cat_id", "prd_type_id",
        )
    )


RECENT_COLUMNS = [
    "ord_id", "seq", "order_date", "order_day", "usr_id", "shp_stat_id", "shp_stat_name", "qty",
    "unit_price", "gross_line_amount", "line_discount", "net_line_amount", "line_amount", "rating",
    "comment_text", "shop_key", "shop_id", "shop_name", "rating_avg", "prd_key", "prd_id", "prd_name",
    "description", "cat_id", "cat_name", "prd_type_id", "prd_type_name", "list_price", "prd_discount",
    "pay_stat_id", "pay_stat_name", "total_amount", "total_discount",
]


def row_limit(limit: float | int) -> int:
    """A row limit as the feed takes it: fractions round down, below 1 means none."""
    return max(0, int(limit // 1))


def recent_order_lines(w: Warehouse, as_of: str, days: int = 90, limit: float | int = 50000) -> DataFrame:
    """The newest lines since midnight of as_of's day minus days, enriched, up to limit rows.

    No upper bound on the date: later lines stay.  Sorted by order date
    descending, order id descending, line number ascending; the sort and
    limit run as one top-k.  ``list_price`` is the catalogue price.
    """
    n = row_limit(limit)
    lines = since(w.fact_order_line, as_of, days)
    lines = lines.where(F.col("order_date") >= F.lit(_oldest_needed_day(lines, n)).cast("timestamp_ntz"))
    e = _enriched_lines(w, lines)
    gross = F.col("qty") * F.col("unit_price")
    out = e.select(
        *[
            F.to_date("order_date").alias("order_day") if c == "order_day"
            else gross.alias("gross_line_amount") if c == "gross_line_amount"
            else F.col("discount").alias("line_discount") if c == "line_discount"
            else (gross - F.col("discount")).alias("net_line_amount") if c == "net_line_amount"
            else F.col(c)
            for c in RECENT_COLUMNS
        ]
    )
    return out.orderBy(F.col("order_date").desc(), F.col("ord_id").desc(), F.col("seq").asc()).limit(n)


def _oldest_needed_day(lines: DataFrame, n: int):
    """The oldest day whose lines can still be among the newest ``n``.

    Counting lines per day is one small aggregate; keeping only lines from
    that day on leaves the final sort about ``n`` rows instead of the whole
    look-back window.
    """
    if n <= 0:
        return "9999-12-31"
    per_day = lines.groupBy(F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # One row per day of the window, so a running sum over a single partition is cheap.
    newer = F.sum("n").over(Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1))
    enough = per_day.select("day", F.coalesce(newer, F.lit(0)).alias("newer")).where(F.col("newer") < n)
    first = enough.agg(F.min("day")).first()[0]
    return str(first) if first is not None else "0001-01-01"


def sales_daily(fact_orders: DataFrame, as_of: str, days: int = 180) -> DataFrame:
    """Per UTC day since the cutoff: gross, discount, net and order count, oldest first."""
    kept = since(fact_orders, as_of, days)
    return (
        kept.groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.sum("total_amount").alias("gross_amount"),
            F.sum("total_discount").alias("total_discount"),
            F.sum(F.col("total_amount") - F.col("total_discount")).alias("net_amount"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy("order_day")
    )


def receipt_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Receipt rows from the operational tables as stored; all five must match."""
    s = sources
    return (
        s["order_header"].select(F.col("ord_id").alias("receipt_no"), "order_date", "usr_id")
        .join(s["app_user"].select("usr_id", F.col("name").alias("customer")), "usr_id")
        .join(
            s["ord_dtl"].select(F.col("ord_id").alias("receipt_no"), "prd_id", "qty", "unit_price"),
            "receipt_no",
        )
        .join(s["product"].select("prd_id", "shop_id", F.col("name").alias("product")), "prd_id")
        .join(s["shop"].select("shop_id", F.col("shop_name").alias("shop")), "shop_id")
        .select(
            "receipt_no", "order_date", "customer", "shop", "product", "qty", "unit_price",
            (F.col("qty") * F.col("unit_price")).alias("total"),
        )
        .orderBy("receipt_no")
    )


def periods(spark: SparkSession) -> DataFrame:
    """The promotion periods as a small table."""
    return spark.createDataFrame(
        [(i, n, s, e) for i, n, s, e in PERIODS], "period_id bigint, name string, start_date string, end_date string"
    ).select(
        "period_id", "name",
        F.to_timestamp_ntz(F.col("start_date")).alias("start_date"),
        F.to_timestamp_ntz(F.col("end_date")).alias("end_date"),
    )


def campaign_periods(campaign: DataFrame, period: DataFrame) -> DataFrame:
    """Campaigns with their period's name, joined on the id, sorted by campaign id."""
    return (
        campaign.join(F.broadcast(period.select("period_id", F.col("name").alias("period_name"))), "period_id")
        .select("cmp_id", F.col("name").alias("campaign_name"), "discount", "start_date", "end_date", "period_name")
        .orderBy("cmp_id")
    )
