"""Product versions against a plain walk over the refreshes, on rows made up for the test."""

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

from souk.plans.product_history import product_history, record_versions, version_store
from souk.sources.specs import SPECS
from souk.sources.store import conform

PRODUCT = "prd_id bigint, name string, price decimal(12,2), shop_id bigint, stock bigint"
DAY = lambda month: datetime(2026, month, 1)


def products(spark, rows):
    return conform(spark.createDataFrame([(k, n, None if p is None else Decimal(p), s, q) for k, n, p, s, q in rows], PRODUCT), SPECS["product"])


def test_sales_stay_with_the_version_that_held(spark, tmp_path):
    store = version_store(spark, str(tmp_path))
    first = [(1, "fig", 5, 1, 9), (2, "pear", None, None, 1), (3, "plum", 2, 1, 1), (None, "lost", 1, 1, 1)]
    assert record_versions(store, products(spark, first), "2026-02-01 00:00:00") == 3
    assert record_versions(store, products(spark, first), "2026-02-15 00:00:00") == 0
    second = [(1, " Fig ", 5, 2, 3), (2, "pear", -4, None, 7), (4, "kiwi", 1, 1, 1), (4, "kiwi", 1, 1, 1)]  # 3 vanished; 2 only looks different
    assert record_versions(store, products(spark, second), "2026-03-01 00:00:00") == 2
    assert record_versions(store, products(spark, first), "2026-03-01 00:00:00") == 0  # that refresh is recorded
    assert record_versions(store, products(spark, [(1, "fig", 6, 2, 3)]), "2026-05-01 00:00:00") == 1

    keys = spark.createDataFrame([(k + 10, k) for k in (1, 2, 3, 4)], "prd_key bigint, prd_id bigint")
    sales = [(11, DAY(1), 1), (11, DAY(2), 2), (11, DAY(3), 4), (11, DAY(4), None), (11, DAY(5), 8), (11, None, 16), (13, None, 32), (14, DAY(1), -1)]
    lines = spark.createDataFrame(
        [(k, d, None if a is None else Decimal(a)) for k, d, a in sales], "prd_key bigint, order_date timestamp_ntz, line_amount decimal(12,2)"
    )
    got = sorted(map(tuple, product_history(store, SimpleNamespace(fact_order_line=lines, dim_product=keys)).collect()))
    assert got == [
        (1, 1, None, DAY(3), 5, 1, 2, 3),
        (1, 2, DAY(3), DAY(5), 5, 2, 2, 4),
        (1, 3, DAY(5), None, 6, 2, 2, 24),
        (2, 1, None, None, 0, None, 0, 0),
        (3, 1, None, None, 2, 1, 1, 32),
        (4, 1, None, None, 1, 1, 1, -1),
    ]
