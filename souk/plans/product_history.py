"""Every version of a product's attributes, kept from refresh to refresh.

The product dimension only knows today's price and shop.  Here each refresh appends the
products that are new or have changed, so that a past sale can be told apart by the price
and shop that held when it was made.  Versions are never rewritten: a version ends where
the next one of its product begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.plans.warehouse import Warehouse, product_members
from souk.sources.specs import LONG, TEXT, TS, TableSpec, dec
from souk.sources.store import TableStore

#: A change in any of these makes a new version; stock and descriptions change too often to keep.
TRACKED = [("prd_name", TEXT), ("price", dec(12, 2)), ("discount", dec(12, 2)), ("cat_id", LONG), ("prd_type_id", LONG), ("shop_id", LONG)]
PRODUCT_VERSION = TableSpec(
    "product_version", [("prd_id", LONG), ("version", LONG), ("valid_from", TS), *TRACKED], keys=[("prd_id", "version")]
)


def version_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, None, {PRODUCT_VERSION.name: PRODUCT_VERSION})


def record_versions(store: TableStore, product: DataFrame, refreshed_at: str) -> int:
    """Append a version of each product that is new or has changed since the last refresh; returns their number.

    A product's first version holds from the start and has no ``valid_from``.  Products that
    vanished keep their last version.  Of rows that repeat a ``prd_id`` the last updated one
    counts; rows without one are left out.  A refresh time that is already recorded adds nothing.
    """
    names = [name for name, _ in TRACKED]
    members = (
        product_members(product)
        .where("prd_id is not null")
        .groupBy("prd_id")
        .agg(F.max(F.struct("updated_at", *names)).alias("row"))
        .select("prd_id", F.struct(*[F.col(f"row.{n}") for n in names]).alias("now"))
    )
    last = store.table(PRODUCT_VERSION.name).groupBy("prd_id").agg(F.max(F.struct("version", *names)).alias("last"))
    same = F.struct(*[F.col(f"last.{n}") for n in names]).eqNullSafe(F.col("now"))
    versions = (
        members.join(last, "prd_id", "left")
        .where(F.col("last").isNull() | ~same)
        .select(
            "prd_id",
            (F.coalesce("last.version", F.lit(0)) + 1).alias("version"),
            F.when(F.col("last").isNotNull(), F.lit(refreshed_at).cast("timestamp_ntz")).alias("valid_from"),
            "now.*",
        )
    )
    tag = f"refresh {refreshed_at}"
    return 0 if store.commit({PRODUCT_VERSION.name: ("append", versions)}, tag) is None else store.appended(PRODUCT_VERSION.name, tag).count()


def product_history(store: TableStore, warehouse: Warehouse) -> DataFrame:
    """Each product version with its period, and the number and net amount of the order lines sold in it.

    Undated lines go to a product's last version.  A line finds its version by counting
    the changes before it, so lines meet one row for each product, however often it changed.
    """
    versions = store.table(PRODUCT_VERSION.name)
    changes = versions.groupBy("prd_id").agg(F.collect_list("valid_from").alias("changes"))
    before = F.size(F.filter("changes", lambda c: F.col("order_date").isNull() | (c <= F.col("order_date"))))
    sold = (
        warehouse.fact_order_line.select("prd_key", "order_date", "line_amount")
        .join(warehouse.dim_product.select("prd_key", "prd_id").join(changes, "prd_id"), "prd_key")
        .groupBy("prd_id", (before + 1).cast("bigint").alias("version"))
        .agg(F.count("*").alias("lines"), F.sum("line_amount").alias("net_amount"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("prd_id").orderBy("version"))
    return (
        versions.withColumn("valid_to", following)
        .join(sold, ["prd_id", "version"], "left")
        .select(
            "prd_id",
            F.col("version").cast("int").alias("version"),
            "valid_from",
            "valid_to",
            "price",
            "shop_id",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("net_amount", F.lit(0)).cast("decimal(22,2)").alias("net_amount"),
        )
    )
