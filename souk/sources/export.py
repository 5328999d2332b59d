"""Exporting reports as JSON for BI tools.

Keys are upper case, days are ``yyyy-MM-dd`` text, times are ISO text in UTC
with milliseconds and a ``Z``, numbers stay JSON numbers and nulls are written
out rather than left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def json_ready(report: DataFrame) -> DataFrame:
    """The report with upper-case keys and dates and times as text."""
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, ISO_UTC)
        cols.append(c.alias(f.name.upper()))
    return report.select(*cols)


def export_json(report: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a report as JSON lines, in report order when ``order_by`` is given."""
    out = json_ready(report)
    if order_by:
        out = out.orderBy(*[c.upper() for c in order_by])
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read an exported report back with the given schema."""
    return spark.read.schema(schema).json(path)
