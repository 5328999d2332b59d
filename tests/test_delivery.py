"""Delivery estimates judged on the lines that arrived later, and on tables without deliveries."""

import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from souk.plans import jobs
from souk.plans.delivery import delivery_estimates, past_deliveries
from souk.plans.shops import MICROS_PER_HOUR, delivery_times
from souk.sources.specs import SHIPPING_CHANGE
from souk.sources.tables import read_table

AS_OF = "2026-06-01 00:00:00"


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_estimates_beat_one_constant_and_promises_are_kept(spark, name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{name}"
    w, changes = jobs.warehouse(spark, folder), read_table(spark, folder, SHIPPING_CHANGE)
    estimates = jobs.delivery_estimates_job(spark, folder)
    due = w.fact_order_line.where(f"order_date >= '{AS_OF}'").join(w.fact_order.where("pay_stat_id = 2"), "ord_id", "left_semi")
    times = delivery_times(w, changes).where(f"micros is not null and order_date >= '{AS_OF}'")
    rows = estimates.join(times.select("ord_id", "seq", (F.col("micros") / MICROS_PER_HOUR).alias("hours")), ["ord_id", "seq"], "left").collect()
    assert len(rows) == len({(r.ord_id, r.seq) for r in rows}) == due.count()
    assert all(0 < r.expected_hours <= r.promise_hours for r in rows)
    arrived = [r for r in rows if r.hours is not None]
    known = delivery_times(w, changes.where(f"changed_at < '{AS_OF}'")).where("micros is not null").select("micros").collect()
    constant = median(r.micros for r in known) / MICROS_PER_HOUR
    error = lambda guess: sum(abs(r.hours - guess(r)) for r in arrived) / len(arrived)
    assert error(lambda r: r.expected_hours) < error(lambda r: constant)
    assert 0.85 <= sum(r.hours <= r.promise_hours for r in arrived) / len(arrived) <= 0.95


def test_lines_get_estimates_before_anything_was_delivered(spark, tiny):
    w, changes = jobs.warehouse(spark, tiny), read_table(spark, tiny, SHIPPING_CHANGE)
    early = "2020-01-01 00:00:00"
    got = delivery_estimates(w, past_deliveries(w, changes, early), early)
    assert got.select("expected_hours", "promise_hours").distinct().collect() == [(72.0, 168.0)]
