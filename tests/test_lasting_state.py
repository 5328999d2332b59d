"""Jobs that keep a warehouse and a store from run to run."""

import pytest

from souk.plans import jobs
from souk.session import AS_OF_CONF, STORE_CONF, WAREHOUSE_CONF, report_time


@pytest.fixture
def lasting(spark, tmp_path):
    spark.conf.set(WAREHOUSE_CONF, f"{tmp_path}/warehouse")
    spark.conf.set(STORE_CONF, f"{tmp_path}/store")
    yield
    spark.conf.unset(WAREHOUSE_CONF)
    spark.conf.unset(STORE_CONF)


def test_daily_runs_grow_the_warehouse_that_reports_read(spark, tiny, lasting):
    first = sorted(jobs.marketplace_daily_run_job(spark, tiny).collect())
    keys = {r.prd_id: r.prd_key for r in jobs.reporting_warehouse(spark, tiny).dim_product.collect()}
    taken_in = jobs.order_intake_batch_job(spark, tiny)
    accepted = {r.ord_id for r in taken_in.where("outcome = 'accepted'").collect()}
    assert taken_in.count() == jobs.read_requests(spark, tiny).count() and accepted
    served = jobs.reporting_warehouse(spark, tiny).fact_order
    assert accepted <= {r.ord_id for r in served.collect()}
    assert sorted(jobs.marketplace_daily_run_job(spark, tiny).collect()) == first
    assert {r.report: r.row_count for r in first}["order_line_flat"] == jobs.order_line_flat_job(spark, tiny).count()
    assert {r.prd_id: r.prd_key for r in jobs.dim_product_job(spark, tiny).collect()} == keys
    assert jobs.order_intake_stream_job(spark, tiny).count() == taken_in.count()  # nothing is taken in twice


def test_streams_resume(spark, tiny, lasting):
    first = sorted(jobs.line_status_stream_job(spark, tiny).collect())
    assert first and sorted(jobs.line_status_stream_job(spark, tiny).collect()) == first


def test_report_date_and_limits(spark, tiny):
    assert report_time(spark) == spark.conf.get(AS_OF_CONF)
    assert jobs.recent_order_lines_job(spark, tiny, days=90, limit=7).count() == 7
    assert jobs.sales_daily_job(spark, tiny, days=10).count() <= 11 + 14  # later orders count too
