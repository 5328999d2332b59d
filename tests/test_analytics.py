import math

import pytest
from pyspark.sql import functions as F

from souk.plans import analytics, analytics_sql, jobs
from support import assert_same, duck

CASES = [
    ("sales_by_shop_month_job", analytics_sql.SALES_BY_SHOP_MONTH_SQL),
    ("sales_by_category_month_job", analytics_sql.SALES_BY_CATEGORY_MONTH_SQL),
    ("top_products_by_category_job", analytics_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ("customer_order_summary_job", analytics_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    ("customer_cohort_retention_job", analytics_sql.CUSTOMER_COHORT_RETENTION_SQL),
    ("product_pairs_job", analytics_sql.PRODUCT_PAIRS_SQL),
    ("shop_rating_from_lines_job", analytics_sql.SHOP_RATING_FROM_LINES_SQL),
    ("stock_cover_job", analytics_sql.STOCK_COVER_SQL),
    ("campaign_window_sales_job", analytics_sql.CAMPAIGN_WINDOW_SALES_SQL),
    ("shipping_backlog_job", analytics_sql.SHIPPING_BACKLOG_SQL),
    ("late_entry_audit_job", analytics_sql.LATE_ENTRY_AUDIT_SQL),
    ("header_line_reconciliation_job", analytics_sql.HEADER_LINE_RECONCILIATION_SQL),
    ("payment_status_daily_job", analytics_sql.PAYMENT_STATUS_DAILY_SQL),
    ("campaign_uplift_job", analytics_sql.CAMPAIGN_UPLIFT_SQL),
    ("repeat_purchase_interval_job", analytics_sql.REPEAT_PURCHASE_INTERVAL_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, path), duck(path), sql)


def test_approx_daily_buyers_within_five_percent(spark, small):
    got = {r.order_day: (r.order_count, r.buyers) for r in jobs.approx_daily_buyers_job(spark, small).collect()}
    exact = jobs.warehouse(spark, small).fact_order.where(F.col("order_date").isNotNull()).groupBy(
        F.to_date("order_date").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("usr_id").alias("u"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        n, b = got[r.d]
        assert n == r.n
        assert abs(b - r.u) <= 0.05 * r.u


def test_approx_quantiles_rank_within_one_percent(spark, small):
    fo = jobs.warehouse(spark, small).fact_order.where(F.col("order_date").isNotNull())
    by_month = {}
    for r in fo.select(F.trunc(F.to_date("order_date"), "month").alias("m"), "total_amount").collect():
        by_month.setdefault(r.m, []).append(r.total_amount)
    out = jobs.approx_order_value_quantiles_job(spark, small).collect()
    assert len(out) == len(by_month)
    for r in out:
        vals = sorted(by_month[r.month_start])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a value of the month"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_long_windows_cost_no_more_than_short_ones(spark):
    lines = spark.range(1000).select(
        F.lit(1).alias("prd_key"), F.lit(1).alias("qty"), F.lit(2).alias("line_amount"),
        F.expr("timestamp_ntz '2020-01-01 00:00:00' + make_dt_interval(id)").alias("order_date"),
    )
    window = "SELECT 1 AS cmp_id, 1 AS prd_id, 1 AS prd_key, timestamp_ntz '{}' AS start_date, timestamp_ntz '{}' AS end_date"
    for start, end, n in (("2000-01-01", "2100-01-01", 1000), ("2020-01-02", "2020-01-02", 1), ("2020-01-02", "2020-01-04 12:00:00", 3)):
        r = analytics.window_sales(spark.sql(window.format(start, end)), lines).first()
        assert (r.n, r.units, r.net) == (n, n, 2 * n)
    assert "Generate explode(sequence" not in analytics.window_sales(spark.sql(window.format("2000-01-01", "2100-01-01")), lines)._jdf.queryExecution().toString()
