"""Reading the operational tables: the entry point of every job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.sources.specs import OPERATIONAL, ORDER_REQUEST, SPECS, TableSpec


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn every empty string (length 0) into null; strings of spaces stay."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.length(f.name) == 0, F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared column types, empty strings as null."""
    return blank_to_null(read_rows(spark, location, spec, fmt))


def read_rows(spark: SparkSession, location: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read one table exactly as stored, empty strings included."""
    path = table_path(location, spec.name) if fmt == "parquet" else f"{location.rstrip('/')}/{spec.name}"
    return spark.read.format(fmt).schema(spec.schema).load(path)


def read_unchanged(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The operational and lookup tables exactly as stored, for copies."""
    return {n: read_rows(spark, location, SPECS[n]) for n in OPERATIONAL}


def read_sources(
    spark: SparkSession, location: str, names: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read the operational and lookup tables (lazily) as a name -> DataFrame map."""
    wanted = names or OPERATIONAL
    return {n: read_table(spark, location, SPECS[n], fmt) for n in wanted}


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    """Raw order requests (request_id, received_at, payload)."""
    return spark.read.schema(ORDER_REQUEST.schema).parquet(table_path(location, ORDER_REQUEST.name))


def profile_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: Spark type, row count and null count.

    Each table is scanned once: a single aggregate counts rows and the nulls
    of every column, and the wide row is then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)
        ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"n{i}").alias("null_count"),
                        )
                        for i, f in enumerate(fields)
                    ]
                )
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                "table_name",
                F.col("c.column_name").alias("column_name"),
                F.col("c.data_type").alias("data_type"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("c.null_count").cast("bigint").alias("null_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
