import re
from glob import glob

import pytest
from pyspark.sql import functions as F

from souk.operators.keys import assign_surrogate_keys, merge_dimension, rank_bucket
from souk.plans import jobs, refresh
from souk.plans.refresh import REPORTED, WarehouseStore, changed_months, refresh_dimension, refresh_warehouse, without_storage_columns
from souk.plans.warehouse import build_warehouse
from souk.sources.tables import read_sources, read_unchanged


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def sources(spark, tiny):
    return read_sources(spark, tiny)


def test_rerun_writes_identical_tables(spark, sources, tmp_path):
    root = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in refresh_warehouse(spark, sources, root).collect()}
    store = WarehouseStore(spark, root)
    run1 = without_storage_columns(store.read_run(store.latest()))
    second = {r.table_name: r.row_count for r in refresh_warehouse(spark, sources, root).collect()}
    assert store.latest() == 2
    run2 = without_storage_columns(store.read_run(2))
    assert first == second
    assert set(first) == set(REPORTED)
    for name, df in run1.tables().items():
        assert same_rows(df, getattr(run2, name)), name


def test_counts_match_lazy_build(spark, sources, tmp_path):
    root = str(tmp_path / "wh")
    counts = {r.table_name: r.row_count for r in refresh_warehouse(spark, sources, root).collect()}
    lazy = build_warehouse(sources)
    for name in ("dim_date", "dim_shop", "dim_product", "dim_campaign", "campaign_bridge", "fact_order", "fact_order_line"):
        assert counts[name] == getattr(lazy, name).count(), name


def test_failed_run_keeps_previous_and_rerun_finishes(spark, sources, tmp_path):
    root = str(tmp_path / "wh")
    refresh_warehouse(spark, sources, root)
    broken = dict(sources)
    broken["ord_dtl"] = sources["ord_dtl"].withColumn(
        "qty", F.when(F.col("seq") > 0, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("qty"))
    )
    with pytest.raises(Exception):
        refresh_warehouse(spark, broken, root)
    store = WarehouseStore(spark, root)
    assert store.latest() == 1
    assert store.read_run(1).fact_order_line.count() > 0
    refresh_warehouse(spark, sources, root)
    assert store.latest() == 2
    clean_root = str(tmp_path / "clean")
    refresh_warehouse(spark, sources, clean_root)
    refresh_warehouse(spark, sources, clean_root)
    clean = without_storage_columns(WarehouseStore(spark, clean_root).read_run(2))
    resumed = without_storage_columns(store.read_run(2))
    for name, df in clean.tables().items():
        assert same_rows(df, getattr(resumed, name)), name


def test_incremental_refresh_writes_only_months_that_differ(spark, sources, tmp_path):
    early = dict(sources)
    for name in ("order_header", "ord_dtl"):
        early[name] = sources[name].where("created_at < '2026-06-01'")
    moved = dict(sources)  # one product changes its shop, which restates its lines of all months
    product, shop = sources["ord_dtl"].where("seq = 1").first().prd_id, sources["shop"].first().shop_id
    moved["product"] = sources["product"].withColumn("shop_id", F.when(F.col("prd_id") == product, shop).otherwise(F.col("shop_id")))
    one, other = WarehouseStore(spark, f"{tmp_path}/one"), WarehouseStore(spark, f"{tmp_path}/other")
    for step, tables in enumerate((early, sources, sources, moved, early)):
        before = {} if step == 0 else one.read_run(step).tables()
        counts = refresh_warehouse(spark, tables, one.root, incremental=True).collect()
        assert sorted(counts) == sorted(refresh_warehouse(spark, tables, other.root).collect())
        after, full = one.read_run(step + 1).tables(), other.read_run(step + 1).tables()
        for name in after:
            assert same_rows(after[name], full[name]), (step, name)
        report = {(r.table_name, r.month_start): r for r in changed_months(spark, one.root, step + 1).collect()}
        for name in ("fact_order", "fact_order_line"):
            rows = {m: frozenset(map(tuple, rs)) for m, rs in by_month(after[name]).items()}
            old = {m: frozenset(map(tuple, rs)) for m, rs in by_month(before[name]).items()} if before else {}
            mine = {m: r for (n, m), r in report.items() if n == name}
            assert mine.keys() == rows.keys() | old.keys()
            for month, r in mine.items():
                assert r.row_count == len(rows.get(month, ())) and r.rewritten == (rows.get(month) != old.get(month))
                parts = glob(f"{one.fact_dir(name)}/order_month={month or '__HIVE_DEFAULT_PARTITION__'}/part={step + 1}-*")
                assert len(parts) == (r.rewritten and month in rows)
        if step in (1, 3):
            assert {r.rewritten for r in report.values()} == {True, False}
        if step == 2:
            assert not any(r.rewritten for r in report.values())


def by_month(fact):
    months = {}
    for r in fact.collect():
        months.setdefault(r.order_month, []).append(r)
    return months


def test_refreshed_dimension_is_published_with_the_other_tables(spark, sources, tmp_path):
    root = str(tmp_path / "wh")
    with pytest.raises(ValueError):
        refresh_dimension(spark, sources, root, "dim_shop")
    refresh_warehouse(spark, sources, root)
    store = WarehouseStore(spark, root)
    first = store.read_run(1)
    renamed = {**sources, "shop": sources["shop"].where("shop_id % 2 = 0").withColumn("shop_name", F.lit("new name"))}
    refresh_dimension(spark, renamed, root, "dim_shop")
    second = store.read_published()
    assert store.latest() == 2 and same_rows(first.fact_order_line, second.fact_order_line)
    assert same_rows(first.dim_shop.select("shop_id", "shop_key"), second.dim_shop.select("shop_id", "shop_key"))
    assert {r.shop_name for r in second.dim_shop.where("shop_id % 2 = 0").collect()} == {"NEW NAME"}


def test_merge_keeps_keys_takes_nulls_keeps_vanished(spark):
    prev = spark.createDataFrame(
        [(1, 10, "A"), (2, 20, "B"), (3, 30, "C")], "k bigint, id bigint, name string"
    )
    src = spark.createDataFrame([(20, None), (30, "C2"), (40, "D"), (5, "E")], "id bigint, name string")
    out = {r.id: (r.k, r.name) for r in merge_dimension(prev, src, "id", "k").collect()}
    assert out[10] == (1, "A")
    assert out[20] == (2, None)
    assert out[30] == (3, "C2")
    assert {out[5][0], out[40][0]} == {4, 5}
    assert out[5][0] < out[40][0]


def test_surrogate_keys_dense_and_independent_of_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("nk"))
    a = assign_surrogate_keys(ids.repartition(7), "nk", "k", 10, rows_per_bucket=300)
    b = assign_surrogate_keys(ids.repartition(3), "nk", "k", 10, rows_per_bucket=300)
    rows = sorted((r.nk, r.k) for r in a.collect())
    assert [k for _, k in rows] == list(range(11, 5011))
    assert same_rows(a, b)


def test_far_off_key_does_not_fill_one_bucket(spark):
    ids = spark.range(5000).select("id").unionByName(spark.createDataFrame([(10**15,)], "id long"))
    numbered = assign_surrogate_keys(ids, "id", "k", rows_per_bucket=500)
    assert [r.k for r in numbered.orderBy("id").collect()] == list(range(1, 5002))
    sizes = ids.groupBy(rank_bucket(ids, "id", 10)).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) < 600


def test_reports_read_the_published_run(spark, tiny, tmp_path):
    names = ["sales_daily", "order_line_flat", "stock_cover", "shipping_backlog", "product_pairs"]
    built = {n: getattr(jobs, f"{n}_job")(spark, tiny) for n in names}
    spark.conf.set(jobs.WAREHOUSE_CONF, f"{tmp_path}/w")
    try:
        with pytest.raises(ValueError):
            jobs.sales_daily_job(spark, tiny)
        refresh_warehouse(spark, read_unchanged(spark, tiny), f"{tmp_path}/w")
        for name, expected in built.items():
            served = getattr(jobs, f"{name}_job")(spark, "/no/sources")
            assert same_rows(served, expected), name
            if name in ("sales_daily", "stock_cover", "shipping_backlog"):
                filters = re.findall(r"PartitionFilters: \[([^\]]+)", served._jdf.queryExecution().toString())
                assert any("order_month" in f for f in filters), name
    finally:
        spark.conf.unset(jobs.WAREHOUSE_CONF)


def test_months_that_differ_are_copied_and_not_worked_out_again(spark, tiny, tmp_path, monkeypatch):
    plans, write = [], refresh.write_fact

    def recording(fact, *where):
        plans.append(fact._jdf.queryExecution().toString())
        write(fact, *where)

    monkeypatch.setattr(refresh, "write_fact", recording)
    tables = read_unchanged(spark, tiny)
    early = tables | {n: tables[n].where("created_at < '2026-06-01'") for n in ("order_header", "ord_dtl")}
    refresh.refresh_warehouse(spark, early, f"{tmp_path}/warehouse")
    plans.clear()
    refresh.refresh_warehouse(spark, tables, f"{tmp_path}/warehouse", incremental=True)
    assert len(plans) == 2 and not any("Aggregate" in p or "Join" in p for p in plans)
