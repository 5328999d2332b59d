"""Column helpers for cleaning and keying warehouse rows.

Cleaning applies to inputs, never to results: a null or negative measure
becomes 0 before any arithmetic, and amounts derived from cleaned inputs (such
as a line amount) may still be negative.  All rounding is half away from zero,
which is what Spark's ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: str | Column) -> Column:
    """Names: spaces trimmed from both ends, upper case, blank as null."""
    return F.nullif(F.upper(F.trim(col(c))), F.lit(""))


def clean_free_text(c: str | Column) -> Column:
    """Descriptions and comments: trimmed only, blank as null."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def non_negative(c: str | Column) -> Column:
    """Null or negative becomes 0; the type is kept."""
    x = col(c)
    return F.greatest(F.coalesce(x, F.lit(0)), F.lit(0))


def clean_money(c: str | Column, precision: int = 12) -> Column:
    """Null or negative becomes 0, then rounded to 2 places."""
    return F.round(non_negative(c), 2).cast(f"decimal({precision},2)")


def date_key(c: str | Column) -> Column:
    """Integer yyyymmdd of a date or time; null stays null."""
    x = col(c)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def whole_seconds(c: str | Column) -> Column:
    """A time cut to whole seconds, kept without zone."""
    return F.date_trunc("second", col(c)).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or time."""
    return F.trunc(F.to_date(col(c)), "month")


def day_cutoff(as_of: str, days: int) -> Column:
    """Midnight of as_of's day minus ``days`` days, as a time without zone."""
    return F.date_sub(F.to_date(F.lit(as_of)), int(days)).cast("timestamp_ntz")
