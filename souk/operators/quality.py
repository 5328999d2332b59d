"""Data-quality jobs: the declared rules the operational store does not enforce.

Every check returns violations as rows of (table_name, rule, key, detail):

* ``unique:<cols>``   a key value held by more than one row
* ``ref:<col>-><parent>`` a reference to no existing parent row
* ``required:<col>``  a missing value (null or an empty string)
* ``width:<col>``     text over its byte limit, or a number too wide for its
  declared precision after rounding to its declared scale

The reference check never shuffles the child table: the distinct referenced
values are reduced first (map-side), compared with the parent, and the child
rows are then matched against the (small) set of missing values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.sources.specs import SPECS, TableSpec

VIOLATION_COLUMNS = ["table_name", "rule", "key", "detail"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_key(spec: TableSpec) -> Column:
    """A row's key as text: its key columns joined by '|', a null part as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in spec.key_columns])


def _violations(df: DataFrame, table: str, rule: Column | str, key: Column, detail: Column) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"),
        rule_col.alias("rule"),
        key.alias("key"),
        detail.cast("string").alias("detail"),
    )


def check_unique(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Every declared primary or unique key value held by two or more rows."""
    parts = []
    for name, df in tables.items():
        for cols in specs[name].keys:
            present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            dup = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            parts.append(
                _violations(
                    dup,
                    name,
                    "unique:" + ",".join(cols),
                    F.concat_ws("|", *[F.col(c).cast("string") for c in cols]),
                    F.col("n"),
                )
            )
    return _union(parts)


def check_references(
    tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS, skip: set[str] | None = None
) -> DataFrame:
    """Rows whose non-null reference matches no parent row.

    ``skip`` names parent tables to leave out (for instance when they are
    absent); references to tables not in ``tables`` are always left out.
    """
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        for col, parent, parent_col in spec.references:
            if parent not in tables or (skip and parent in skip):
                continue
            values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("__v")).distinct()
            parents = tables[parent].select(F.col(parent_col).alias("__v"))
            missing = values.join(parents, "__v", "left_anti")
            hits = df.join(missing, F.col(col) == F.col("__v"), "left_semi")
            parts.append(
                _violations(hits, name, f"ref:{col}->{parent}", row_key(spec), F.col(col)).distinct()
            )
    return _union(parts)


def missing_columns(df: DataFrame, spec: TableSpec) -> Column:
    """The names of the required columns that a row lacks."""
    types = dict(df.dtypes)
    missing = [F.col(c).isNull() | (F.length(c) == 0) if types[c] == "string" else F.col(c).isNull() for c in spec.required]
    return F.array_compact(F.array(*[F.when(m, F.lit(c)) for c, m in zip(spec.required, missing)]))


def wide_columns(spec: TableSpec) -> Column:
    """(c, d): each column of a row that is too long or wide for its declared type, and its length or value."""
    checks = []
    for c, limit in spec.text_bytes.items():
        n = F.octet_length(c)
        checks.append(F.when(n > limit, F.struct(F.lit(c).alias("c"), n.cast("string").alias("d"))))
    for c, (p, s) in spec.number_width.items():
        too_wide = F.abs(F.round(F.col(c), s)) >= F.lit(10 ** (p - s))
        checks.append(F.when(too_wide, F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("d"))))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<struct<c:string,d:string>>")


def check_required(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Missing values in required columns; one pass over each table."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        hits = df.select(row_key(spec).alias("__key"), F.explode(missing_columns(df, spec)).alias("__col"))
        parts.append(
            _violations(
                hits, name, F.concat(F.lit("required:"), F.col("__col")), F.col("__key"), F.lit(None)
            ).distinct()
        )
    return _union(parts)


def check_domains(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Text over its byte limit and numbers too wide for their declared (precision, scale)."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        if not (spec.text_bytes or spec.number_width):
            continue
        hits = df.select(row_key(spec).alias("__key"), F.explode(wide_columns(spec)).alias("__v"))
        parts.append(
            _violations(
                hits, name, F.concat(F.lit("width:"), F.col("__v.c")), F.col("__key"), F.col("__v.d")
            ).distinct()
        )
    return _union(parts)


def all_violations(
    tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS, skip: set[str] | None = None
) -> DataFrame:
    """The rows of all four checks as one table."""
    return _union(
        [
            check_unique(tables, specs),
            check_references(tables, specs, skip),
            check_required(tables, specs),
            check_domains(tables, specs),
        ]
    )


def summarize(violations: DataFrame) -> DataFrame:
    """Violations per (table_name, rule); rules without violations do not appear."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
