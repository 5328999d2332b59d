import pytest
from pyspark.sql import functions as F

from souk.operators import quality, quality_sql
from souk.plans import jobs
from souk.sources.specs import SPECS
from souk.sources.store import conform
from support import assert_same, duck

CASES = [
    ("check_unique_job", quality_sql.CHECK_UNIQUE_SQL),
    ("check_references_job", quality_sql.CHECK_REFERENCES_SQL),
    ("check_required_job", quality_sql.CHECK_REQUIRED_SQL),
    ("check_domains_job", quality_sql.CHECK_DOMAINS_SQL),
    ("data_quality_report_job", quality_sql.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, path), duck(path), sql)


def test_planted_violations(spark):
    # Rows made up for the test, each breaking one declared rule.
    shop = conform(
        spark.createDataFrame(
            [(1, "ok", "4.50", 10), (1, "dup", "4.50", 11), (2, "", "9.995", 12), (3, "x" * 34 + "ก" * 23, None, 99)],
            "shop_id bigint, shop_name string, rating_avg string, usr_id bigint",
        ).withColumn("created_at", F.lit("2026-01-01").cast("timestamp_ntz")),
        SPECS["shop"],
    ).withColumn("updated_at", F.col("created_at"))
    shop = shop.withColumn("shop_name", F.nullif("shop_name", F.lit("")))
    users = conform(spark.createDataFrame([(10,), (11,), (12,)], "usr_id bigint"), SPECS["app_user"])
    tables = {"shop": shop, "app_user": users}
    rows = {(r.rule, r.key, r.detail) for r in quality.all_violations(tables).where("table_name = 'shop'").collect()}
    assert ("unique:shop_id", "1", "2") in rows
    assert ("ref:usr_id->app_user", "3", "99") in rows
    assert ("required:shop_name", "2", None) in rows
    assert ("width:rating_avg", "2", "10.00") in rows
    assert ("width:shop_name", "3", str(34 + 23 * 3)) in rows
