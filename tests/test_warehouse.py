import pytest
from pyspark.sql import functions as F

from souk.plans import jobs, reports_sql, warehouse_sql
from support import assert_same, duck

CASES = [
    ("fact_order_job", warehouse_sql.FACT_ORDER_SQL),
    ("fact_order_line_job", warehouse_sql.FACT_ORDER_LINE_SQL),
    ("dim_shop_job", warehouse_sql.DIM_SHOP_SQL),
    ("dim_product_job", warehouse_sql.DIM_PRODUCT_SQL),
    ("dim_campaign_job", warehouse_sql.DIM_CAMPAIGN_SQL),
    ("dim_date_job", warehouse_sql.DIM_DATE_SQL),
    ("campaign_bridge_job", warehouse_sql.CAMPAIGN_BRIDGE_SQL),
    ("order_line_flat_job", reports_sql.ORDER_LINE_FLAT_SQL),
    ("campaign_products_job", reports_sql.CAMPAIGN_PRODUCTS_SQL),
    ("receipt_lines_job", reports_sql.RECEIPT_LINES_SQL),
    ("campaign_periods_job", reports_sql.CAMPAIGN_PERIODS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sales_daily_ordered(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(jobs.sales_daily_job(spark, path), duck(path), reports_sql.SALES_DAILY_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_recent_order_lines_ordered(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(jobs.recent_order_lines_job(spark, path), duck(path), reports_sql.RECENT_ORDER_LINES_SQL, ordered=True)


def test_calendar_example(spark):
    from souk.plans.warehouse import calendar

    df = spark.createDataFrame([("2027-01-01",)], "d string").select(F.to_date("d").alias("date_value"))
    r = calendar(df).first()
    assert (r.date_key, r.day_of_week_num, r.day_name, r.week_of_year, r.year_num, r.is_weekend) == (
        20270101, 6, "FRIDAY", 53, 2027, "N")
