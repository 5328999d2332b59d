import contextlib
import io

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from souk.plans import jobs

JOBS = sorted(n for n in dir(jobs) if n.endswith("_job"))
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().toString()
    return [n for n in PYTHON_NODES if n in plan]


@pytest.fixture
def written_plans(monkeypatch):
    """Python steps in the plan of every frame that is written as Parquet or JSON."""
    found = []
    for kind in ("parquet", "json"):
        write = getattr(DataFrameWriter, kind)

        def recording(self, *args, write=write, **options):
            found.extend(python_nodes(self._df))
            return write(self, *args, **options)

        monkeypatch.setattr(DataFrameWriter, kind, recording)
    return found


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plans(spark, tiny, name, written_plans):
    df = getattr(jobs, name)(spark, tiny)
    assert not python_nodes(df) and not written_plans


def test_python_in_a_written_frame_is_seen(spark, tmp_path, written_plans):
    frame = spark.range(3).select(F.pandas_udf(lambda ids: ids + 1, "long")("id").alias("id"))
    frame.write.parquet(f"{tmp_path}/frame")
    assert written_plans == ["ArrowEvalPython"]


def test_scans_prune_columns(spark, small):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.sales_daily_job(spark, small).explain()
    scans = [ln for ln in out.getvalue().splitlines() if "FileScan parquet" in ln]
    assert len(scans) == 1
    read = scans[0].split("[", 1)[1].split("]", 1)[0]
    assert [c.split("#")[0] for c in read.split(",")] == [
        "ord_id", "order_date", "total_amount", "total_discount", "updated_at"
    ]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_order_dedupe_combines_map_side(spark, small):
    plan = _plan(jobs.warehouse(spark, small).fact_order)
    assert "partial_max_by" in plan and "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_duplicates_do_not_decode_requests_again_and_again(spark, tiny):
    plan = _plan(jobs.duplicate_order_requests_job(spark, tiny))
    assert "request_id" in plan and "payload" not in plan


def test_reference_check_does_not_shuffle_children(spark, small):
    from souk.operators.quality import check_references
    from souk.sources.tables import read_sources

    s = read_sources(spark, small, ["ord_dtl", "product"])
    plan = _plan(check_references(s))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
