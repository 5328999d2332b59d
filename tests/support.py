"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False, float_tol: float = 1e-9):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    for i, (a, b) in enumerate(zip(got, want)):
        if a != b:
            close = len(a) == len(b) and all(
                x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= float_tol * max(1, abs(y)))
                for x, y in zip(a, b)
            )
            assert close, f"row {i} differs:\n spark {a}\n duck  {b}"
