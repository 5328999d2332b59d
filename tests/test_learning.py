from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from souk.plans import jobs


def best_partners(w, least):
    """The five best products by (customer, rank), from pairs that share at least ``least`` baskets; and all pairs."""
    ids = {r.prd_key: r.prd_id for r in w.dim_product.collect()}
    lines = [(r.ord_id, r.usr_id, ids[r.prd_key]) for r in w.fact_order_line.select("ord_id", "usr_id", "prd_key").collect()]
    baskets = defaultdict(set)
    bought = defaultdict(set)
    for o, u, p in lines:
        baskets[o].add(p)
        bought[u].add(p)
    pair = defaultdict(int)
    for items in baskets.values():
        for a in items:
            for b in items:
                if a != b:
                    pair[(a, b)] += 1
    want = {}
    for u, items in bought.items():
        score = defaultdict(int)
        for (a, b), n in pair.items():
            if n >= least and a in items and b not in items:
                score[b] += n
        ranked = sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for i, (p, s) in enumerate(ranked, 1):
            want[(u, i)] = (p, float(s))
    return want, pair


def test_recommendation_job_counts_pairs_seen_once(spark, tiny):
    want, pair = best_partners(jobs.warehouse(spark, tiny), 1)
    assert 1 in pair.values() and want != best_partners(jobs.warehouse(spark, tiny), 2)[0]
    got = {(r.usr_id, r.rank): (r.prd_id, r.score) for r in jobs.product_recommendations_job(spark, tiny).collect()}
    assert got == want


def smoothed_units(w, fading):
    """Units by product and weekday, each week before 2026-07-01 counting ``fading`` times the week after it."""
    ids = {r.prd_key: r.prd_id for r in w.dim_product.collect()}
    sums = defaultdict(float)
    for r in w.fact_order_line.where(
        F.to_date("order_date") < F.lit("2026-07-01")
    ).select("prd_key", F.to_date("order_date").alias("day"), "qty").collect():
        weeks = ((date(2026, 7, 1) - r.day).days - 1) // 7
        sums[(ids[r.prd_key], r.day.isoweekday() % 7 + 1)] += float(r.qty) * (1 - fading) * fading**weeks
    return sums


def test_forecast_job_favours_recent_weeks(spark, tiny):
    w = jobs.warehouse(spark, tiny)
    sums = smoothed_units(w, 0.9)
    rows = jobs.demand_forecast_job(spark, tiny).collect()
    assert len(rows) == w.dim_product.count() * 28 and any(r.units > 0 for r in rows)
    for r in rows:
        assert abs(r.units - sums.get((r.prd_id, r.forecast_day.isoweekday() % 7 + 1), 0.0)) < 1e-9
