"""Warehouse load: calendar, dimensions, bridge and facts.

Every builder is a pure DataFrame -> DataFrame function.  ``build_warehouse``
wires them into one lazy warehouse over a set of source tables, optionally
merging the dimensions into a previous run; ``souk.plans.refresh`` writes the
same tables as a published run.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.cleaning import (
    clean_free_text,
    clean_money,
    clean_name,
    date_key,
    non_negative,
    whole_seconds,
)
from souk.operators.keys import merge_dimension
from souk.sources.specs import LOOKUPS


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the largest version value.

    Rows that tie on (key, version) must be identical.  Each column is picked
    with ``max_by`` so the aggregate keeps fixed-width buffers and runs as a
    hash aggregate with map-side combining.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.max_by(c, version).alias(c) for c in others if c != version],
                               F.max(version).alias(version)).select(*df.columns)


def fact_order(order_header: DataFrame) -> DataFrame:
    """One row per order: the latest version, date key and cleaned totals."""
    latest = latest_version(order_header, "ord_id", "updated_at")
    return latest.select(
        "ord_id",
        "order_date",
        date_key("order_date").alias("order_date_key"),
        "usr_id",
        "pay_stat_id",
        clean_money("total_amount").alias("total_amount"),
        clean_money("total_discount").alias("total_discount"),
    )


def unique_lines(ord_dtl: DataFrame) -> DataFrame:
    """Order lines with exact copies counted once and conflicting numbers dropped.

    Rows sharing (ord_id, seq) are kept only when they are all equal: the
    smallest and largest whole row of each group must match.
    """
    others = [c for c in ord_dtl.columns if c not in ("ord_id", "seq")]
    g = ord_dtl.groupBy("ord_id", "seq").agg(
        F.min(F.struct(*others)).alias("lo"), F.max(F.struct(*others)).alias("hi")
    )
    return g.where(F.col("lo").eqNullSafe(F.col("hi"))).select("ord_id", "seq", "lo.*")


def line_amount() -> Column:
    """A line's net amount from its cleaned quantity, price and discount, before their own rounding."""
    return F.round(non_negative("qty") * non_negative("unit_price") - non_negative("discount"), 2)


def product_keys(product: DataFrame, shop: DataFrame, dim_product: DataFrame, dim_shop: DataFrame) -> DataFrame:
    """Surrogate keys of every source product whose shop exists: (prd_id, prd_key, shop_key)."""
    return (
        product.select("prd_id", "shop_id")
        .join(shop.select("shop_id"), "shop_id", "left_semi")
        .join(dim_product.select("prd_id", "prd_key"), "prd_id")
        .join(dim_shop.select("shop_id", "shop_key"), "shop_id")
        .select("prd_id", "prd_key", "shop_key")
    )


def fact_order_line(
    ord_dtl: DataFrame,
    fact_orders: DataFrame,
    product: DataFrame,
    shop: DataFrame,
    dim_product: DataFrame,
    dim_shop: DataFrame,
) -> DataFrame:
    """Each valid line with order date, user, product and shop keys and its net amount.

    A line is kept when its order is in the order fact, its product in the
    product source and that product's shop in the shop source.  The line
    amount is computed from cleaned inputs before their own rounding; it is null where
    it is too large for its column, so that one absurd order cannot stop a refresh.
    """
    # One shuffle by order serves both the grouping by line and the join with orders.
    lines = unique_lines(ord_dtl.repartition("ord_id"))
    keys = product_keys(product, shop, dim_product, dim_shop)
    joined = lines.join(
        fact_orders.select("ord_id", "order_date", "order_date_key", "usr_id"), "ord_id"
    ).join(keys, "prd_id")
    return joined.select(
        "ord_id",
        "seq",
        "order_date",
        "order_date_key",
        "usr_id",
        "shop_key",
        "prd_key",
        "shp_stat_id",
        non_negative("qty").cast("decimal(18,4)").alias("qty"),
        clean_money("unit_price").alias("unit_price"),
        clean_money("discount").alias("discount"),
        line_amount().try_cast("decimal(12,2)").alias("line_amount"),
        F.col("rating").cast("decimal(3,1)").alias("rating"),
        clean_free_text("comment_text").alias("comment_text"),
    )


def date_bounds(order_header: DataFrame, campaign: DataFrame) -> DataFrame:
    """One row: first and last calendar day, both null when there are no orders.

    Each side is reduced to one row before the (one-by-one) cross join.
    """
    o = order_header.agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(F.to_date("order_date")).alias("o_lo"),
        F.max(F.to_date("order_date")).alias("o_hi"),
    )
    c = campaign.agg(F.min(F.to_date("start_date")).alias("c_lo"), F.max(F.to_date("end_date")).alias("c_hi"))
    return o.crossJoin(c).select(
        F.when(F.col("orders") > 0, F.least("o_lo", "c_lo")).alias("first_day"),
        F.when(F.col("orders") > 0, F.greatest("o_hi", "c_hi")).alias("last_day"),
    )


def calendar(days: DataFrame, day: str = "date_value") -> DataFrame:
    """Calendar attributes of a column of dates (English names, ISO week)."""
    d = F.col(day)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week_num"),
        F.upper(F.date_format(d, "EEEE")).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.upper(F.date_format(d, "MMMM")).alias("month_name"),
        F.quarter(d).alias("quarter_num"),
        F.year(d).alias("year_num"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Y")).otherwise(F.lit("N")).alias("is_weekend"),
    )


def dim_date(order_header: DataFrame, campaign: DataFrame) -> DataFrame:
    """One row per day from the first to the last day, ends included."""
    b = date_bounds(order_header, campaign).where(F.col("first_day") <= F.col("last_day"))
    days = b.select(F.explode(F.sequence("first_day", "last_day")).alias("date_value"))
    return calendar(days)


def shop_members(shop: DataFrame) -> DataFrame:
    return shop.select(
        "shop_id",
        clean_name("shop_name").alias("shop_name"),
        F.round(F.coalesce(F.col("rating_avg"), F.lit(0)), 2).cast("decimal(5,2)").alias("rating_avg"),
        "usr_id",
        whole_seconds("created_at").alias("created_at"),
        whole_seconds("updated_at").alias("updated_at"),
    )


def product_members(product: DataFrame) -> DataFrame:
    return product.select(
        "prd_id",
        clean_name("name").alias("prd_name"),
        clean_free_text("description").alias("description"),
        clean_money("price").alias("price"),
        non_negative("stock").cast("bigint").alias("stock"),
        clean_money("discount").alias("discount"),
        "cat_id",
        "prd_type_id",
        "shop_id",
        whole_seconds("created_at").alias("created_at"),
        whole_seconds("updated_at").alias("updated_at"),
    )


def campaign_members(campaign: DataFrame) -> DataFrame:
    return campaign.select(
        "cmp_id",
        clean_name("name").alias("cmp_name"),
        clean_money("discount").alias("discount"),
        "start_date",
        "end_date",
        "period_id",
        whole_seconds("created_at").alias("created_at"),
        whole_seconds("updated_at").alias("updated_at"),
    )


DIM_SHOP_COLUMNS = ["shop_key", "shop_id", "shop_name", "rating_avg", "usr_id", "created_at", "updated_at"]
DIM_PRODUCT_COLUMNS = [
    "prd_key", "prd_id", "prd_name", "description", "price", "stock", "discount",
    "cat_id", "prd_type_id", "shop_id", "created_at", "updated_at",
]
DIM_CAMPAIGN_COLUMNS = [
    "cmp_key", "cmp_id", "cmp_name", "discount", "start_date", "end_date", "period_id",
    "created_at", "updated_at",
]


def dim_shop(shop: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Shop dimension: cleaned name, rating null as 0, merged on shop_id."""
    return merge_dimension(previous, shop_members(shop), "shop_id", "shop_key").select(*DIM_SHOP_COLUMNS)


def dim_product(product: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Product dimension: cleaned name, description and measures, merged on prd_id."""
    return merge_dimension(previous, product_members(product), "prd_id", "prd_key").select(*DIM_PRODUCT_COLUMNS)


def dim_campaign(campaign: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Campaign dimension: cleaned name and discount, merged on cmp_id."""
    return merge_dimension(previous, campaign_members(campaign), "cmp_id", "cmp_key").select(
        *DIM_CAMPAIGN_COLUMNS
    )


def campaign_bridge(cmp_prd: DataFrame) -> DataFrame:
    """The (cmp_id, prd_id) links as they are, not de-duplicated."""
    return cmp_prd.select("cmp_id", "prd_id")


LOOKUP_ID = {"category": "cat_id", "prd_type": "prd_type_id", "pay_stat": "pay_stat_id", "shp_stat": "shp_stat_id"}


def lookup_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """The four lookup copies as one frame: (lookup, id, parent_id, name, audit)."""
    parts = []
    for name in LOOKUPS:
        df = tables[name]
        parent = F.col("cat_id") if name == "prd_type" else F.lit(None).cast("bigint")
        parts.append(
            df.select(
                F.lit(name).alias("lookup"),
                F.col(LOOKUP_ID[name]).alias("id"),
                parent.alias("parent_id"),
                "name",
                "created_at",
                "updated_at",
                "created_by",
                "updated_by",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Warehouse:
    """The warehouse tables of one run, as DataFrames."""

    category: DataFrame
    prd_type: DataFrame
    pay_stat: DataFrame
    shp_stat: DataFrame
    dim_date: DataFrame
    dim_shop: DataFrame
    dim_product: DataFrame
    dim_campaign: DataFrame
    campaign_bridge: DataFrame
    fact_order: DataFrame
    fact_order_line: DataFrame

    @classmethod
    def table_names(cls) -> list[str]:
        return [f.name for f in fields(cls)]

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.table_names()}


class LazyWarehouse:
    """Warehouse tables built from source tables on first use.

    Building a dimension runs a small action (the key range of its new
    members), so a report that only reads the order fact never pays for the
    dimensions.
    """

    def __init__(self, sources: dict[str, DataFrame], previous: Warehouse | None = None):
        self.s = sources
        self.previous = previous
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    def _prior(self, name: str) -> DataFrame | None:
        return getattr(self.previous, name) if self.previous is not None else None

    category = property(lambda self: self.s["category"])
    prd_type = property(lambda self: self.s["prd_type"])
    pay_stat = property(lambda self: self.s["pay_stat"])
    shp_stat = property(lambda self: self.s["shp_stat"])
    campaign_bridge = property(lambda self: self._once("bridge", lambda: campaign_bridge(self.s["cmp_prd"])))
    dim_date = property(lambda self: self._once("date", lambda: dim_date(self.s["order_header"], self.s["campaign"])))
    dim_shop = property(lambda self: self._once("shop", lambda: dim_shop(self.s["shop"], self._prior("dim_shop"))))
    dim_product = property(
        lambda self: self._once("product", lambda: dim_product(self.s["product"], self._prior("dim_product")))
    )
    dim_campaign = property(
        lambda self: self._once("campaign", lambda: dim_campaign(self.s["campaign"], self._prior("dim_campaign")))
    )
    fact_order = property(lambda self: self._once("order", lambda: fact_order(self.s["order_header"])))
    fact_order_line = property(
        lambda self: self._once(
            "line",
            lambda: fact_order_line(
                self.s["ord_dtl"], self.fact_order, self.s["product"], self.s["shop"], self.dim_product, self.dim_shop
            ),
        )
    )

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in Warehouse.table_names()}


def build_warehouse(sources: dict[str, DataFrame], previous: Warehouse | None = None) -> LazyWarehouse:
    """Every warehouse table over the source tables, each built when first read."""
    return LazyWarehouse(sources, previous)
