"""Request-log reports against their DuckDB reference SQL, plus the
histogram-quantile and approximate-percentile rules on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillguard.operators import monitoring as mon
from tillguard.plans import service_reports as svc

CASES = [
    ("request_metrics", svc.REQUEST_METRICS_SQL),
    ("request_rate", svc.REQUEST_RATE_SQL),
    ("latency_p95", svc.LATENCY_P95_SQL),
    ("latency_status", svc.LATENCY_STATUS_SQL),
    ("request_outcomes", svc.REQUEST_OUTCOMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, compare, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    compare(getattr(svc, name)(spark, data_dir), sql, data_dir, rel=1e-9, abs_=1e-9)


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, timestamp timestamp, handler string, method string, "
              "status int, duration_s double")


def test_p95_interpolates_inside_bucket(spark):
    t0 = dt.datetime(2026, 4, 1, 12, 0, 0)
    rows = [(i, t0, "/v1/predict", "POST", 200, 0.05 if i < 90 else 0.3) for i in range(100)]
    out = mon.latency_p95(_requests(spark, rows))
    vals = {r.p95_s for r in out.collect()}
    assert vals and all(abs(v - 0.3) < 1e-12 for v in vals)
    assert out.count() == 60  # the pane lies in 60 windows of 5 minutes


def test_p95_in_inf_bucket_is_highest_bound(spark):
    t0 = dt.datetime(2026, 4, 1, 12, 0, 0)
    rows = [(i, t0, "/h", "GET", 200, 5.0) for i in range(10)]
    assert {r.p95_s for r in mon.latency_p95(_requests(spark, rows)).collect()} == {1.0}


def test_latency_status_without_window(spark):
    t0 = dt.datetime(2026, 4, 1, 12, 0, 0)
    rows = [(1, t0, "/health", "GET", 200, 0.01)]
    out = mon.latency_status(_requests(spark, rows), t0).collect()
    assert len(out) == 1 and out[0].window_end is None and out[0].status is None


def test_approx_percentiles_rank_error(spark, sf001):
    out = svc.latency_percentiles_approx(spark, sf001)
    req = svc.request_log(spark, sf001).withColumn("hour", F.date_trunc("hour", "timestamp"))
    groups = {}
    for r in req.select("hour", "handler", "method", "duration_s").collect():
        groups.setdefault((r.hour, r.handler, r.method), []).append(r.duration_s)
    rows = out.collect()
    assert len(rows) == 3 * len(groups)
    for r in rows:
        vals = sorted(groups[(r.hour, r.handler, r.method)])
        n = len(vals)
        assert r.n == n and r.value in vals
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        # some rank of the value lies within 0.01 * n of q * n (ties widen it)
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
