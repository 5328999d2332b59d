"""Settlement, delivery times, left-out lines and line statuses against plain SQL, and their edge cases."""

import random
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from souk.plans import jobs, shops, shops_sql
from souk.plans.campaign_prices import best_stretches
from support import assert_same, duck

CASES = [
    ("shop_settlement_job", shops_sql.SHOP_SETTLEMENT_SQL),
    ("shop_fulfilment_time_job", shops_sql.SHOP_FULFILMENT_TIME_SQL),
    ("refresh_line_rejects_job", shops_sql.REFRESH_LINE_REJECTS_SQL),
    ("line_status_stream_job", shops_sql.LINE_STATUS_SQL),
    ("stock_reservation_job", shops_sql.STOCK_RESERVATION_SQL),
    ("campaign_price_calendar_job", shops_sql.CAMPAIGN_PRICE_CALENDAR_SQL),
    ("sales_restatement_job", shops_sql.SALES_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, path), duck(path), sql)


def test_cents_left_over_and_orders_without_shops(spark):
    orders = [(1, "0.05", "0"), (2, "0", "0.05"), (3, "1", "0"), (4, "7", "0"), (5, "0", "0")]
    lines = [(1, 10, "1"), (1, 20, "1"), (1, 30, "1"), (2, 10, "1"), (2, 20, "1"), (2, 30, "1"), (3, 10, "-5"), (3, 20, "0"), (5, 30, "2")]
    warehouse = SimpleNamespace(
        fact_order=spark.createDataFrame(
            [(i, None, 2, Decimal(a), Decimal(d)) for i, a, d in orders],
            "ord_id long, order_date timestamp_ntz, pay_stat_id long, total_amount decimal(12,2), total_discount decimal(12,2)"),
        fact_order_line=spark.createDataFrame([(o, k, Decimal(a)) for o, k, a in lines], "ord_id long, shop_key long, line_amount decimal(12,2)"),
        dim_shop=spark.createDataFrame([(10, 3), (20, 2), (30, 1)], "shop_key long, shop_id long"),
    )
    shares = sorted((r.ord_id, r.shop_id or 0, r.cents) for r in shops.order_shares(warehouse).collect())
    assert shares == [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 1, -2), (2, 2, -2), (2, 3, -1), (3, 0, 100), (4, 0, 700), (5, 1, 0)]


def test_ranked_values_match_sorting(spark):
    draw = random.Random(6)
    rows = [(key, draw.choice([draw.randrange(100), 7, -3])) for key in range(5) for _ in range(draw.randrange(1, 60))]
    ranks = {"first": F.lit(1), "middle": F.floor((F.col("n") + 1) / 2), "last": F.col("n")}
    got = shops.ranked_values(spark.createDataFrame(rows, "k int, v long"), "k", "v", ranks, 10).collect()
    for r in got:
        own = sorted(v for k, v in rows if k == r.k)
        assert (r.first, r.middle, r.last) == (own[0], own[(len(own) + 1) // 2 - 1], own[-1])
    assert len(got) == 5


def test_best_campaign_at_every_moment(spark):
    draw = random.Random(11)
    runs = []
    for k in range(120):
        start = draw.randrange(60)
        runs.append((draw.randrange(4), k, draw.randrange(5), start, start + draw.randrange(1, 25)))
    stretches = best_stretches(spark.createDataFrame(runs, "prd_id long, cmp_id long, discount int, start long, end long")).collect()
    for product in range(4):
        own = sorted((r.start, r.end, r.cmp_id) for r in stretches if r.prd_id == product)
        found = {t: c for a, b, c in own for t in range(a, b)}
        best = {t: min((-d, c) for p, c, d, a, b in runs if p == product and a <= t < b)[1]
                for t in range(90) if any(p == product and a <= t < b for p, _, _, a, b in runs)}
        assert found == best and sum(b - a for a, b, _ in own) == len(best)
        assert all(x[1] < y[0] or x[2] != y[2] for x, y in zip(own, own[1:]))
