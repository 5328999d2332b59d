"""Warehouse refreshes as published runs, full or incremental.

A warehouse folder holds numbered runs.  A run writes its tables first and publishes
itself last with a small manifest, so readers always see either the previous complete
run or the new one, never a mix.  The manifest says which run wrote each table, and for
the facts each order month, so a run can keep what older runs wrote.  A run that stops
midway leaves only files that no manifest names; the next refresh takes the same number
again and overwrites them, so it ends with exactly what an uninterrupted run writes.
Dimensions merge into the latest published run, which is how surrogate keys carry from
run to run.

Order of work: snapshot of the six changing tables (every later step reads
only the snapshot), lookup copies, calendar, the three dimensions (written
and read back before the line fact keys into them), bridge, then both facts,
partitioned by order month.  An incremental refresh works out every fact month's
digest, which does not depend on the order of rows, and writes only months whose digest
differs from the previous run's.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from souk.functions.cleaning import month_start
from souk.plans.warehouse import (
    Warehouse,
    campaign_bridge,
    dim_campaign,
    dim_date,
    dim_product,
    dim_shop,
    fact_order,
    fact_order_line,
    lookup_dimensions,
)
from souk.sources.specs import CHANGING, LOOKUPS, SPECS
from souk.sources.store import read_or_none, stored
from souk.sources.tables import blank_to_null

MANIFEST_SCHEMA = "run bigint, table_name string, month date, row_count bigint, digest string, part string"
FACTS = ("fact_order", "fact_order_line")
REPORTED = [
    "lookup_dimensions", "dim_date", "dim_shop", "dim_product", "dim_campaign",
    "campaign_bridge", "fact_order", "fact_order_line",
]
DIMENSIONS = {"dim_shop": (dim_shop, "shop"), "dim_product": (dim_product, "product"), "dim_campaign": (dim_campaign, "campaign")}


def stage_snapshot(sources: dict[str, DataFrame], staging_dir: str) -> DataFrame:
    """Copy the six changing tables unchanged into ``staging_dir``; one row per table with its count.

    A new snapshot replaces the previous one in the same folder.
    """
    spark = next(iter(sources.values())).sparkSession
    counts = []
    for name in CHANGING:
        path = f"{staging_dir}/{name}"
        sources[name].write.mode("overwrite").option("compression", "zstd").parquet(path)
        counts.append((name, spark.read.schema(SPECS[name].schema).parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_staged(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    return {n: blank_to_null(spark.read.schema(SPECS[n].schema).parquet(f"{staging_dir}/{n}")) for n in CHANGING}


ROWS_PER_FILE = 5_000_000


def write_fact(df: DataFrame, path: str, part: str | None = None) -> None:
    """Write a fact partitioned by order month; with ``part``, beside what other parts hold.

    Rows are first dealt out by month and order time, so a task holds a stretch
    of one month or a few whole ones and the number of files follows the number
    of tasks, not tasks times months.  The time order lets Parquet row-group
    statistics skip data for date filters.
    """
    ordered = (
        df.withColumn("order_month", month_start("order_date"))
        .repartitionByRange("order_month", "order_date")
        .sortWithinPartitions("order_month", "order_date")
    )
    if part is None:
        writer = ordered.write.mode("overwrite").partitionBy("order_month")
    else:
        writer = ordered.withColumn("part", F.lit(part)).write.mode("append").partitionBy("order_month", "part")
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)


@dataclass(frozen=True)
class Entry:
    """A table of a run, or one order month of a fact: its size, its digest and where its files are.

    ``part`` is the run that wrote a whole table, or the label of the write that stored a month.
    """

    table_name: str
    month: date | None
    row_count: int
    digest: str | None
    part: str


def month_entries(fact: DataFrame, name: str, part: str) -> dict[date | None, Entry]:
    """One entry for each order month; equal sets of rows have equal digests, whatever their order."""
    row = [F.col(c) for c in fact.columns if c != "order_month"]
    row += [c.isNull() for c in row]  # a hash skips nulls, wherever they stand
    digest = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    months = fact.groupBy(month_start("order_date").alias("month")).agg(F.count("*").alias("n"), F.concat_ws(":", *digest).alias("digest"))
    return {r.month: Entry(name, r.month, r.n, r.digest, part) for r in months.collect()}


def in_months(months: Iterable[date | None]) -> Column:
    """Is a row's order month, null for undated rows, among ``months``?"""
    dated = [F.lit(m) for m in months if m is not None]
    undated = F.col("order_month").isNull() if None in months else F.lit(False)
    return F.coalesce(F.col("order_month").isin(*dated), F.lit(False)) | undated


class WarehouseStore:
    """Numbered warehouse runs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_dir(self, run: int) -> str:
        return f"{self.root}/runs/r{run:08d}"

    def latest(self) -> int | None:
        published = read_or_none(self.spark, f"{self.root}/runs/*/published", MANIFEST_SCHEMA)
        return None if published is None else published.agg(F.max("run")).first()[0]

    def entries(self, run: int) -> list[Entry]:
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.run_dir(run)}/published").collect()
        return [Entry(r.table_name, r.month, r.row_count, r.digest, r.part) for r in rows]

    def months(self, run: int | None, name: str) -> dict[date | None, Entry]:
        """The order months of a fact in a run; none without a run."""
        return {} if run is None else {e.month: e for e in self.entries(run) if e.table_name == name and e.digest}

    def publish(self, run: int, entries: list[Entry]) -> None:
        rows = [(run, e.table_name, e.month, e.row_count, e.digest, e.part) for e in entries]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.run_dir(run)}/published")

    def fact_dir(self, name: str) -> str:
        return f"{self.root}/facts/{name}"

    def read_fact(self, run: int, name: str, months: Iterable[Entry]) -> DataFrame:
        """The given months as one table; ``run`` has the fact's columns."""
        columns = self.spark.read.parquet(f"{self.run_dir(run)}/{name}_columns")
        label = lambda month: "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
        paths = [f"{self.fact_dir(name)}/order_month={label(e.month)}/part={e.part}" for e in months]
        if not paths:
            return columns
        schema = StructType([*columns.schema.fields, StructField("part", StringType())])
        return self.spark.read.schema(schema).option("basePath", self.fact_dir(name)).parquet(*paths).drop("part")

    def read_run(self, run: int) -> Warehouse:
        entries = self.entries(run)
        at = {e.table_name: e.part for e in entries}
        tables = {
            name: self.read_fact(run, name, [e for e in entries if e.table_name == name and e.digest])
            if name in FACTS
            else self.spark.read.parquet(f"{self.run_dir(int(at[name]))}/{name}")
            for name in Warehouse.table_names()
        }
        return Warehouse(**tables)

    def read_published(self) -> Warehouse | None:
        run = self.latest()
        return None if run is None else self.read_run(run)

    def row_counts(self, run: int) -> DataFrame:
        """Rows of each table that a refresh reports."""
        counts = dict.fromkeys(REPORTED, 0)
        for e in self.entries(run):
            if e.table_name in counts:
                counts[e.table_name] += e.row_count
        return self.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def _write_fact_months(
    store: WarehouseStore, run: int, name: str, fact: DataFrame, previous: int | None
) -> dict[date | None, Entry]:
    """Write the months of a fact that differ from the previous run (all without one) and return every month's entry.

    To be compared, the fact is worked out once and put aside, and differing months are copied from there.
    """
    part = f"{run}-{uuid.uuid4().hex[:12]}"  # files of a write that failed stay unnamed
    columns = fact.limit(0).withColumn("order_month", F.lit(None).cast("date"))
    columns.write.mode("overwrite").parquet(f"{store.run_dir(run)}/{name}_columns")
    if previous is None:
        write_fact(fact, store.fact_dir(name), part)
        written = read_or_none(store.spark, f"{store.fact_dir(name)}/order_month=*/part={part}", fact.schema)
        return {} if written is None else month_entries(written, name, part)
    fact = stored(fact, f"compared_{name}")
    before, now = store.months(previous, name), month_entries(fact, name, part)
    kept = {m: before[m] for m, e in now.items() if m in before and before[m].digest == e.digest}
    differing = [m for m in now if m not in kept]
    if differing:
        months = fact.withColumn("order_month", month_start("order_date")).where(in_months(differing))
        write_fact(months.drop("order_month"), store.fact_dir(name), part)
    return now | kept


def refresh_warehouse(spark: SparkSession, sources: dict[str, DataFrame], root: str, incremental: bool = False) -> DataFrame:
    """Run one refresh into the warehouse folder ``root``; returns (table_name, row_count).

    An incremental refresh gives the same tables as a full one, but keeps the files of
    fact months that do not differ from the previous run.
    """
    store = WarehouseStore(spark, root)
    previous_run = store.latest()
    previous = store.read_run(previous_run) if previous_run is not None else None
    run = (previous_run or 0) + 1
    d = store.run_dir(run)
    read = spark.read.parquet

    stage_snapshot(sources, f"{d}/staging")
    staged = read_staged(spark, f"{d}/staging")

    for name in LOOKUPS:
        sources[name].write.mode("overwrite").parquet(f"{d}/{name}")
    lookup_dimensions({name: read(f"{d}/{name}") for name in LOOKUPS}).write.mode("overwrite").parquet(f"{d}/lookup_dimensions")

    dim_date(staged["order_header"], staged["campaign"]).write.mode("overwrite").parquet(f"{d}/dim_date")
    for name, (build, source) in DIMENSIONS.items():
        prior = getattr(previous, name) if previous is not None else None
        build(staged[source], prior).write.mode("overwrite").parquet(f"{d}/{name}")
    campaign_bridge(staged["cmp_prd"]).write.mode("overwrite").parquet(f"{d}/campaign_bridge")

    compared = previous_run if incremental else None
    order_months = _write_fact_months(store, run, "fact_order", fact_order(staged["order_header"]), compared)
    orders = store.read_fact(run, "fact_order", order_months.values()).drop("order_month")
    lines = fact_order_line(
        staged["ord_dtl"], orders, staged["product"], staged["shop"], read(f"{d}/dim_product"), read(f"{d}/dim_shop")
    )
    line_months = _write_fact_months(store, run, "fact_order_line", lines, compared)
    whole = [*LOOKUPS, *[name for name in REPORTED if name not in FACTS]]
    entries = [Entry(name, None, read(f"{d}/{name}").count(), None, str(run)) for name in whole]
    store.publish(run, [*entries, *order_months.values(), *line_months.values()])
    return store.row_counts(run)


def refresh_dimension(spark: SparkSession, sources: dict[str, DataFrame], root: str, name: str) -> DataFrame:
    """Merge one dimension into the latest run and publish the result as a new run that keeps all other tables."""
    store = WarehouseStore(spark, root)
    previous = store.latest()
    if previous is None:
        raise ValueError(f"{root} holds no published run; refresh the warehouse first")
    run, (build, source) = previous + 1, DIMENSIONS[name]
    path = f"{store.run_dir(run)}/{name}"
    build(sources[source], getattr(store.read_run(previous), name)).write.mode("overwrite").parquet(path)
    for fact in FACTS:
        columns = spark.read.parquet(f"{store.run_dir(previous)}/{fact}_columns")
        columns.write.mode("overwrite").parquet(f"{store.run_dir(run)}/{fact}_columns")
    merged = spark.read.parquet(path)
    kept = [e for e in store.entries(previous) if e.table_name != name]
    store.publish(run, [*kept, Entry(name, None, merged.count(), None, str(run))])
    return merged


def changed_months(spark: SparkSession, root: str, run: int) -> DataFrame:
    """(table_name, month_start, row_count, rewritten) for each fact month of a run or the one before it."""
    store = WarehouseStore(spark, root)
    rows = []
    for name in FACTS:
        before, now = store.months(run - 1 or None, name), store.months(run, name)
        for month in before.keys() | now.keys():
            size = now[month].row_count if month in now else 0
            same = month in before and month in now and before[month].digest == now[month].digest
            rows.append((name, month, size, not same))
    return spark.createDataFrame(rows, "table_name string, month_start date, row_count bigint, rewritten boolean")


def without_storage_columns(w: Warehouse) -> Warehouse:
    """The run's tables without the storage-only month partition column."""
    t = w.tables()
    for f in FACTS:
        if "order_month" in t[f].columns:
            t[f] = t[f].drop("order_month")
    return Warehouse(**t)


def member_changes(
    first_sources: dict[str, DataFrame],
    second_sources: dict[str, DataFrame],
    first: Warehouse,
    second: Warehouse,
) -> DataFrame:
    """How each dimension member fared in a second load over a first one.

    origin is 'updated' (in both sources), 'inserted' (only the second) or
    'retained' (only the first); name is the cleaned name held after the
    merge; key_kept tells whether the surrogate key survived (null for
    inserted members).
    """
    dims = [
        ("shop", "shop", "dim_shop", "shop_id", "shop_key", "shop_name"),
        ("product", "product", "dim_product", "prd_id", "prd_key", "prd_name"),
        ("campaign", "campaign", "dim_campaign", "cmp_id", "cmp_key", "cmp_name"),
    ]
    parts = []
    for label, src, dim, nk, key, name in dims:
        a = first_sources[src].select(F.col(nk).alias("natural_id")).distinct().withColumn("in_a", F.lit(True))
        b = second_sources[src].select(F.col(nk).alias("natural_id")).distinct().withColumn("in_b", F.lit(True))
        old = getattr(first, dim).select(F.col(nk).alias("natural_id"), F.col(key).alias("old_key"))
        new = getattr(second, dim).select(F.col(nk).alias("natural_id"), F.col(key).alias("new_key"), F.col(name).alias("name"))
        j = new.join(a, "natural_id", "left").join(b, "natural_id", "left").join(old, "natural_id", "left")
        origin = (
            F.when(F.col("in_a") & F.col("in_b"), F.lit("updated"))
            .when(F.col("in_b"), F.lit("inserted"))
            .otherwise(F.lit("retained"))
        )
        parts.append(
            j.select(
                F.lit(label).alias("dim"),
                "natural_id",
                origin.alias("origin"),
                "name",
                F.when(F.col("old_key").isNotNull(), F.col("old_key") == F.col("new_key")).alias("key_kept"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
