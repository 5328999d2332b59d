import json
from datetime import datetime, timedelta
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from souk.plans import jobs
from souk.sources.export import export_json
from souk.sources.store import RefusedDelete, TableStore, append_rows, delete_rows, later_commits
from support import duck


def test_delete_refused_while_children_remain(spark, tiny, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), tiny)
    targets = store.table("order_header").where("pay_stat_id = 3").select("ord_id").distinct()
    assert store.table("ord_dtl").join(targets, "ord_id", "left_semi").count() > 0
    with pytest.raises(RefusedDelete):
        delete_rows(store, "order_header", "too-early", matching=("ord_id", targets))
    assert store.changes() == []
    lines = delete_rows(store, "ord_dtl", "lines", matching=("ord_id", targets))
    heads = delete_rows(store, "order_header", "heads", matching=("ord_id", targets))
    assert lines[0] > 0 and heads[0] > 0
    assert store.table("order_header").where("pay_stat_id = 3").count() == 0
    assert store.table("ord_dtl").join(targets, "ord_id", "left_semi").count() == 0


def test_delete_rows_job_counts(spark, small):
    out = {r.table_name: (r.deleted, r.remaining) for r in jobs.delete_rows_job(spark, small).collect()}
    con = duck(small)
    ids = "SELECT DISTINCT ord_id FROM order_header WHERE pay_stat_id = 3"
    for table in ("ord_dtl", "order_header"):
        deleted = con.execute(f"SELECT count(*) FROM {table} WHERE ord_id IN ({ids})").fetchone()[0]
        total = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert out[table] == (deleted, total - deleted)


def test_append_fills_omitted_columns(spark, tiny, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), tiny)
    before = store.table("category").count()
    rows = spark.createDataFrame([(900, "NEW")], "cat_id bigint, name string")
    out = append_rows(store, "category", rows, "2026-07-01 00:00:00", "add").collect()
    assert len(out) == 1
    r = out[0]
    assert str(r.created_at) == "2026-07-01 00:00:00" and r.created_by is None
    assert store.table("category").count() == before + 1
    assert append_rows(store, "category", rows, "2026-07-01 00:00:00", "add").count() == 1
    assert store.table("category").count() == before + 1


def test_json_export_keeps_nulls_and_formats(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, None, "2026-01-02 03:04:05.678")], "order_count bigint, amount decimal(12,2), ts string"
    ).select("order_count", "amount", F.to_timestamp_ntz("ts").alias("ts"), F.to_date(F.lit("2026-01-02")).alias("day"))
    path = str(tmp_path / "out.json")
    export_json(df, path)
    text = "".join(p.read_text() for p in Path(path).glob("part-*"))
    obj = json.loads(text.strip().splitlines()[0])
    assert obj == {"ORDER_COUNT": 1, "AMOUNT": None, "TS": "2026-01-02T03:04:05.678Z", "DAY": "2026-01-02"}


def test_export_report_round_trip(spark, small):
    back = jobs.export_report_json_job(spark, small)
    report = jobs.sales_daily_job(spark, small)
    assert back.count() == report.count()
    got = {r.ORDER_DAY: (r.GROSS_AMOUNT, r.NET_AMOUNT, r.ORDER_COUNT) for r in back.collect()}
    for r in report.collect():
        assert got[r.order_day.isoformat()] == (r.gross_amount, r.net_amount, r.order_count)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_profile_matches_duckdb(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    rows = jobs.read_sources_job(spark, path).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows)
    for r in rows:
        n = con.execute(f"SELECT count(*) FROM {r.table_name}").fetchone()[0]
        nulls = con.execute(
            f"SELECT count(*) FROM {r.table_name} WHERE nullif(CAST({r.column_name} AS VARCHAR), '') IS NULL"
            if r.data_type == "string"
            else f"SELECT count(*) FROM {r.table_name} WHERE {r.column_name} IS NULL"
        ).fetchone()[0]
        assert (r.row_count, r.null_count) == (n, nulls), (r.table_name, r.column_name)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("order_header", "order_date")] == "timestamp_ntz"
    assert types[("ord_dtl", "qty")] == "decimal(18,4)"


def test_log_globs_name_later_commits_only():
    for seq in (0, 7, 9, 10, 99, 123, 1999, 9999999998):
        pattern = later_commits(seq)[2:-1].split(",")
        for other in {0, 1, 8, 9, 10, 11, 98, 100, 122, 124, 130, 200, 1998, 2000, 9999999999, seq, seq + 1}:
            assert any(fnmatch(f"{other:010d}", p) for p in pattern) == (other > seq), (seq, other)


def test_compaction_keeps_every_row_and_later_commits(spark, tmp_path):
    kinds = "cat_id bigint, name string, created_at timestamp_ntz"
    day = lambda k: datetime(2026, 1, 1) + timedelta(days=k)
    rows = [(k % 50, "x", day(k % 40)) for k in range(400)]
    store = TableStore(spark, str(tmp_path), None)
    loaded = spark.createDataFrame(rows, kinds).withColumn("day", F.to_date("created_at"))
    assert store.append_in_steps("category", loaded, "day", "history") == 40
    store.commit({"pay_stat": ("append", spark.range(3).withColumnRenamed("id", "pay_stat_id"))}, "other table")
    early = TableStore(spark, str(tmp_path), None).table("category")
    started = early.toLocalIterator()  # a reader that began before the compaction
    next(started)

    class Interrupted(TableStore):
        def rows(self, name):  # a commit that arrives while the tables are being merged
            TableStore(spark, str(tmp_path), None).commit({"category": ("append", spark.createDataFrame([(99, "late", day(0))], kinds).coalesce(1))}, "late")
            return super().rows(name)

    first = Interrupted(spark, str(tmp_path), None).compact(["category"]).first()
    assert (first.commits, first.row_count) == (40, 401) and first.files <= 2
    store = TableStore(spark, str(tmp_path), None)
    values = lambda frame: sorted((r.cat_id, r.created_at) for r in frame.collect())
    assert values(store.table("category")) == sorted([(k, d) for k, _, d in rows] + [(99, day(0))])
    assert len(list(started)) == 399 and store.table("pay_stat").count() == 3
    assert len(store.live_folders("category")[0]) == 2
    assert store.commit({"category": ("append", early)}, "history-2026-01-05") is None  # merged commits are not forgotten

    class Stopped(TableStore):
        def rows(self, name):
            if name == "pay_stat":
                raise RuntimeError("stopped for the test")
            return super().rows(name)

    with pytest.raises(RuntimeError):
        Stopped(spark, str(tmp_path), None).compact(["category", "pay_stat"])
    again = {r.table_name: r for r in TableStore(spark, str(tmp_path), None).compact(["category", "pay_stat"]).collect()}
    assert (again["category"].commits, again["category"].row_count, again["pay_stat"].row_count) == (1, 401, 3)
    assert len(TableStore(spark, str(tmp_path), None).live_folders("category")[0]) == 1
