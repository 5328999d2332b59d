"""Kept and rejected rows of all operational tables against a row-by-row version."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from souk.operators.cleansing import clean_tables, enough_partitions, kept_rows
from souk.operators.quality import all_violations
from souk.sources.specs import OPERATIONAL, SPECS
from souk.sources.tables import read_unchanged


def first_broken_rule(row, spec, kept):
    if any(row[c] in (None, "") for c in spec.required):
        return "required"
    for c, limit in spec.text_bytes.items():
        if row[c] is not None and len(row[c].encode()) > limit:
            return "width"
    for c, (p, s) in spec.number_width.items():
        if row[c] is not None and abs(Decimal(row[c]).quantize(Decimal(1).scaleb(-s), ROUND_HALF_UP)) >= 10 ** (p - s):
            return "width"
    for c, parent, parent_column in spec.references:
        if row[c] is not None and row[c] not in kept[parent, parent_column]:
            return "reference"
    return None


def brute_force(tables):
    kept, rejects, sizes = {}, Counter(), {}
    for name in OPERATIONAL:
        spec = SPECS[name]
        rows = {r: first_broken_rule(r, spec, kept) for r in set(tables[name])}
        for key in spec.keys:
            holders = defaultdict(list)
            for r, reason in rows.items():
                if reason in (None, "key"):
                    holders[tuple(r[c] for c in key)].append(r)
            for same in holders.values():
                latest = max(r["updated_at"] for r in same)
                winners = [r for r in same if r["updated_at"] == latest]
                for r in same:
                    if len(winners) > 1 or r["updated_at"] < latest:
                        rows[r] = "key"
        for r, reason in rows.items():
            if reason:
                rejects[name, "|".join("" if r[c] is None else str(r[c]) for c in spec.key_columns), reason] += 1
        good = [r for r, reason in rows.items() if not reason]
        sizes[name] = len(good)
        for c, _ in spec.columns:
            kept[name, c] = {r[c] for r in good}
    return rejects, sizes


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_a_row_by_row_version(spark, request, tmp_path, folder):
    tables = read_unchanged(spark, request.getfixturevalue(folder))
    nameless = F.when(F.col("shop_id") % 3 == 0, "").otherwise(F.col("shop_name"))
    tables["shop"] = tables["shop"].withColumn("shop_name", nameless)  # no table lacks a required value
    rejects = clean_tables(tables, str(tmp_path))
    want, sizes = brute_force({name: df.collect() for name, df in tables.items()})
    assert Counter(map(tuple, rejects.collect())) == want and {r for *_, r in want} >= {"required", "width", "reference"}
    kept = {name: kept_rows(spark, str(tmp_path), name) for name in OPERATIONAL}
    assert {name: df.count() for name, df in kept.items()} == sizes
    assert all_violations(kept).count() == 0


def test_partitions_follow_the_number_of_rows(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with enough_partitions(spark.range(1000), rows_per_task=9):
        assert spark.conf.get(name) == "112"
    with enough_partitions(spark.range(1)):
        assert spark.conf.get(name) == before
    assert spark.conf.get(name) == before
