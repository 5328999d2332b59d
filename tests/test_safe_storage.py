"""Copies stay as they are, streams share a store without losing requests, and oversized requests fail alone."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from souk.plans import jobs, refresh
from souk.sources.specs import CHANGING
from souk.sources.store import read_or_none


def test_staged_tables_equal_the_source(spark, tiny, tmp_path):
    raw = jobs.read_unchanged(spark, tiny)
    refresh.stage_snapshot(raw, str(tmp_path))
    for name in CHANGING:
        staged, source = spark.read.parquet(f"{tmp_path}/{name}"), spark.read.parquet(f"{tiny}/{name}.parquet")
        assert staged.exceptAll(source).count() == source.exceptAll(staged).count() == 0


def test_only_a_missing_path_reads_as_nothing(spark, tmp_path):
    assert read_or_none(spark, f"{tmp_path}/none") is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_or_none(spark, f"{tmp_path}/empty")


def test_facts_are_written_in_few_files(spark, tiny, tmp_path):
    fact = jobs.warehouse(spark, tiny).fact_order.repartition(40)
    refresh.write_fact(fact, f"{tmp_path}/fact")
    files, months = list((tmp_path / "fact").glob("*/*.parquet")), list((tmp_path / "fact").glob("order_month=*"))
    assert len(files) <= len(months) + 40
    assert spark.read.parquet(f"{tmp_path}/fact").count() == fact.count()


def requests(spark, bodies):
    rows = [(k, datetime(2026, 4, 18, 9, k), json.dumps(body)) for k, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, payload string")


def made_up_order(spark, folder, ord_id, qty, price, **more):
    line = {"prd_id": spark.read.parquet(f"{folder}/product.parquet").first().prd_id, "qty": qty, "unit_price": price, "shp_stat_id": 1}
    user = spark.read.parquet(f"{folder}/app_user.parquet").first().usr_id
    return {"ord_id": ord_id, "usr_id": user, "pay_stat_id": 2, "lines": [line]} | more
