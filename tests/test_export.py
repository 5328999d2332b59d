"""The JSON feed of order lines against the report that it is written from."""

from souk.plans import jobs
from souk.sources.export import json_ready


def test_order_line_feed_equals_the_report(spark, small):
    report = json_ready(jobs.recent_order_lines_job(spark, small))
    feed = jobs.export_order_lines_json_job(spark, small)
    assert [(f.name, f.dataType) for f in feed.schema] == [(f.name, f.dataType) for f in report.schema]
    assert feed.count() > 0
    assert feed.exceptAll(report).count() == 0 and report.exceptAll(feed).count() == 0
