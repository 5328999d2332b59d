"""Word arrays and runs of words as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between characters of the regular expression class ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def paired(left: str, right: str, shift: int, combine: Callable[[Column, Column], Column]) -> Column:
    """combine(left[i], right[i + shift]) for every i that has both.

    ``left`` and ``right`` name columns of an earlier projection, each used more
    than once here, so Spark computes them once and not once an element.
    """
    count = F.greatest(F.lit(0), F.least(F.size(left), F.size(right) - shift))
    return F.zip_with(F.slice(left, 1, count), F.slice(right, shift + 1, count), combine)
