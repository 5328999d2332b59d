"""Sorting tables into rows that a store enforcing its declared rules would accept, and the rest.

Tables are judged parents first, so a row that points at a rejected parent is rejected
too.  Each table is written once with its verdicts, which the next ones read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.quality import missing_columns, row_key, wide_columns
from souk.sources.specs import OPERATIONAL, SPECS, TableSpec

ROWS_PER_TASK = 250_000


@contextmanager
def enough_partitions(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Iterator[None]:
    """Deal what is shuffled inside out to as many partitions as the table needs, so that a task's memory does not grow with it."""
    conf, name = rows.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), -(-rows.count() // rows_per_task))))
    try:
        yield
    finally:
        conf.set(name, before)


def lost_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``lost``: does the row lose one of the table's keys to another row that is ``sound``?

    Of the sound rows with the same key the latest keeps it; if several are the latest,
    all lose it.  Versions are counted before they are compared, and only keys held more
    than once are joined back, so a key held by very many rows is no burden to one task.
    """
    rows = rows.withColumn("lost", F.lit(False))
    for number, key in enumerate(spec.keys):
        names = {c: f"__k{number}_{c}" for c in key}
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        versions = rows.where(F.col("sound") & complete).groupBy(*key, "updated_at").agg(F.count("*").alias("n"))
        contested = (
            versions.groupBy(*key)
            .agg(F.sum("n").alias("holders"), F.max("updated_at").alias("latest"), F.max_by("n", "updated_at").alias("latest_holders"))
            .where("holders > 1")
            .withColumnsRenamed(names)
        )
        same_key = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in names.items()])
        loses = F.col("latest").isNotNull() & ((F.col("updated_at") < F.col("latest")) | (F.col("latest_holders") > 1))
        rows = rows.join(contested, same_key, "left").withColumn("lost", F.col("lost") | F.coalesce(loses, F.lit(False)))
        rows = rows.drop(*names.values(), "holders", "latest", "latest_holders")
    return rows


def judge_table(rows: DataFrame, spec: TableSpec, kept: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows with ``reason``, the first rule that rejects a row: required, width, reference or key.

    Rows are not matched with their parents but with the few references that have none, so
    that the many rows of one best-seller or customer are not gathered and sorted in one task.
    """
    judged = rows.distinct().withColumn("orphan", F.lit(False))
    for number, (column, parent, parent_column) in enumerate(spec.references):
        missing = f"__missing{number}"
        parents = kept[parent].select(F.col(parent_column).alias(missing))
        orphaned = rows.select(F.col(column).alias(missing)).where(F.col(missing).isNotNull()).distinct().join(parents, missing, "left_anti")
        judged = judged.join(orphaned, F.col(column) == F.col(missing), "left")
        judged = judged.withColumn("orphan", F.col("orphan") | F.col(missing).isNotNull()).drop(missing)
    reason = (
        F.when(F.size(missing_columns(rows, spec)) > 0, "required")
        .when(F.size(wide_columns(spec)) > 0, "width")
        .when(F.col("orphan"), "reference")
    )
    judged = lost_keys(judged.withColumn("reason", reason).withColumn("sound", F.col("reason").isNull()), spec)
    return judged.select(*rows.columns, F.when(F.col("sound") & F.col("lost"), "key").otherwise(F.col("reason")).alias("reason"))


def clean_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Judge every operational table; returns (table_name, key, reason) of each rejected row.

    Writes ``<folder>/<table>/rejected=false`` with the kept rows, unchanged, and
    ``rejected=true`` with the others and their reason.  Exact repeats count once.
    """
    spark = next(iter(tables.values())).sparkSession
    kept: dict[str, DataFrame] = {}
    rejects = []
    for name in OPERATIONAL:
        path, spec = f"{folder}/{name}", SPECS[name]
        judged = judge_table(tables[name], spec, kept)
        with enough_partitions(tables[name]):
            judged.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
        written = spark.read.schema(f"{_ddl(judged)}, rejected boolean").parquet(path)
        kept[name] = written.where("NOT rejected").select(*tables[name].columns)
        rejects.append(written.where("rejected").select(F.lit(name).alias("table_name"), row_key(spec).alias("key"), "reason"))
    return reduce(DataFrame.unionByName, rejects)


def kept_rows(spark, folder: str, name: str) -> DataFrame:
    """The kept rows of a table that ``clean_tables`` wrote to the folder."""
    return spark.read.parquet(f"{folder}/{name}").where("NOT rejected").select(*SPECS[name].schema.names)


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)
