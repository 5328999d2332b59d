import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from souk.plans import jobs
from souk.plans.warehouse import fact_order, fact_order_line
from souk.session import WORKDIR_CONF
from souk.sources.specs import SPECS
from souk.sources.store import conform
from souk.sources.tables import read_requests

T0 = "2026-07-01 00:00:00"


def _table(spark, name, rows):
    cols = [c for c in rows[0]] if rows else []
    df = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in cols))
    return conform(df.select(*[F.col(c) for c in cols]), SPECS[name]).withColumn(
        "created_at", F.lit(T0).cast("timestamp_ntz")
    ).withColumn("updated_at", F.lit(T0).cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def stored(spark):
    return {
        "app_user": _table(spark, "app_user", [{"usr_id": "1", "username": "a"}, {"usr_id": "2", "username": "b"}]),
        "product": _table(spark, "product", [{"prd_id": "1", "name": "p1"}, {"prd_id": "2", "name": "p2"}]),
        "pay_stat": _table(spark, "pay_stat", [{"pay_stat_id": str(i), "name": "s"} for i in (1, 2, 3)]),
        "shp_stat": _table(spark, "shp_stat", [{"shp_stat_id": str(i), "name": "s"} for i in (1, 2, 3)]),
        "order_header": _table(spark, "order_header", [{"ord_id": "100", "usr_id": "1", "pay_stat_id": "1"}]),
        "ord_dtl": _table(
            spark, "ord_dtl",
            [{"ord_id": "300", "seq": "1", "prd_id": "1", "shp_stat_id": "1"},
             {"ord_id": "300", "seq": "2", "prd_id": "1", "shp_stat_id": "1"}],
        ),
    }


def line(prd=1, qty=1, price=10, ship=1, **kw):
    return {"prd_id": prd, "qty": qty, "unit_price": price, "shp_stat_id": ship, **kw}


def body(ord_id, lines, usr=1, pay=2, **kw):
    return json.dumps({"ord_id": ord_id, "usr_id": usr, "pay_stat_id": pay, "lines": lines, **kw})


# Requests below are made up for the test.
REQUESTS = [
    (1, body(1, [line(qty="2", price=0)])),
    (2, body(2, [line(), line(prd=0)])),
    (3, body(3, [line(discount=1000)])),
    (4, body(4, [line(prd=9)])),
    (5, body(5, [line(prd=9)])),
    (6, body(5, [line()])),
    (7, body(5, [line()])),
    (8, body(8, [line(seq=None), line(seq=5), line()])),
    (9, body(9, [line(), line(seq=1)])),
    (10, body(10, [line(qty=1, price=10)], total_amount=0)),
    (11, body(11, [line(qty=1, price="1.005")])),
    (12, body(100, [line()])),
    (13, '{"ord_id": 13, "usr_id": 1, "pay_stat_id": 2, "lines": [{"prd_id": 1'),
    (14, body(14, [line(ship=True)])),
    (15, body(15, [line()], order_date="2026-01-02T03:04:05.678+07:00")),
    (16, body(16, [line()])),
    (17, body(300, [line()])),
    (18, body(18, [line(price="12,50")])),
    (19, body(19, [])),
    (20, body("20", [line(qty=" 3 ", price="+4.5")], usr=3)),
]


PLAIN_DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*")
PLAIN_INTEGER = re.compile(r"\s*[+-]?\d+\s*")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?")


def _is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, str) and PLAIN_INTEGER.fullmatch(v) is not None


def _is_num(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and PLAIN_DECIMAL.fullmatch(v) is not None


def _valid_date(v):
    if v is None or v == "":
        return True
    if not isinstance(v, str) or ISO.fullmatch(v) is None:
        return False
    try:
        datetime.fromisoformat(v.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def brute_force_shape(payload):
    """A plain-Python reading of the validity rules: (valid, error_line)."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    header_ok = all(_is_int(obj.get(k)) for k in ("ord_id", "usr_id", "pay_stat_id"))
    lines = obj.get("lines")
    first_bad = None
    if isinstance(lines, list):
        for i, ln in enumerate(lines):
            bad = not isinstance(ln, dict)
            if not bad:
                bad = (
                    not (_is_int(ln.get("prd_id")) and int(str(ln.get("prd_id")).strip()) != 0)
                    or not (_is_int(ln.get("shp_stat_id")) and int(str(ln.get("shp_stat_id")).strip()) != 0)
                    or not _is_num(ln.get("qty"))
                    or not _is_num(ln.get("unit_price"))
                    or any(ln.get(k) is not None and not _is_num(ln.get(k)) for k in ("discount", "rating"))
                    or (ln.get("seq") is not None and not _is_int(ln.get("seq")))
                )
            if bad:
                first_bad = i
                break
    lines_ok = isinstance(lines, list) and len(lines) > 0 and first_bad is None
    totals_ok = all(obj.get(k) is None or _is_num(obj.get(k)) for k in ("total_amount", "total_discount"))
    valid = header_ok and lines_ok and totals_ok and _valid_date(obj.get("order_date"))
    return valid, (first_bad if header_ok else None)


def test_rejected_requests_keep_payload_and_rule(spark, small):
    requests = spark.read.parquet(f"{small}/order_request.parquet")
    refused = {r.request_id: r for r in jobs.rejected_order_requests_job(spark, small).collect()}
    outcomes = {r.request_id: r for r in jobs.order_intake_batch_job(spark, small).collect()}
    assert set(refused) == {k for k, r in outcomes.items() if r.outcome != "accepted"}
    sent = {r.request_id: r.payload for r in requests.collect()}
    rules = {
        "invalid": {"json", "header", "line", "value"},
        "duplicate": {"stored", "batch"},
        "constraint": {"user", "pay_stat", "product", "shp_stat", "width", "seq"},
    }
    for k, r in refused.items():
        assert r.payload == sent[k] and r.rule in rules[r.outcome]
        assert (r.error_line is not None) == (r.rule in ("line", "product", "shp_stat"))


def test_invalid_requests_are_put_aside(spark, tiny, tmp_path):
    before = spark.conf.get(WORKDIR_CONF)
    spark.conf.set(WORKDIR_CONF, str(tmp_path))
    try:
        judged = {r.request_id: r for r in jobs.validate_order_requests_job(spark, tiny).collect()}
    finally:
        spark.conf.set(WORKDIR_CONF, before)
    aside = {r.request_id: r for r in spark.read.parquet(f"{tmp_path}/validate_order_requests/*/quarantine").collect()}
    assert aside.keys() == {k for k, r in judged.items() if not r.valid} and aside
    sent = {r.request_id: r.payload for r in jobs.read_requests(spark, tiny).collect()}
    assert all(r.payload == sent[k] and r.error_line == judged[k].error_line and r.rule for k, r in aside.items())
