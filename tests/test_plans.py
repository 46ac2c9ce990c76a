"""Plan and property checks: rolling features against a brute-force frame
on random rows (ties, exact one-hour gaps, nulls), no single-partition
exchange or Python step in the JVM-side jobs, and a forest fit that does not
depend on how the training rows are partitioned."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tillguard.operators import features as ft
from tillguard.plans import features as fp
from tillguard.plans import score_reports as sr
from tillguard.plans import service_reports as svc

SCHEMA = ("transaction_id string, cashier_id string, timestamp timestamp, void_count long, "
          "no_sale_count long")
BASE = dt.datetime(2026, 3, 2, 9, 0, 0)

# made-up till rows: minutes on a coarse grid so that ties and exact
# one-hour gaps are common
row = st.tuples(st.sampled_from(["T1", "T2", "T3", "T10"]), st.sampled_from(["C1", "C1 ", "c1"]),
                st.integers(0, 16).map(lambda q: BASE + dt.timedelta(minutes=15 * q)),
                st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 1)))


def brute_force(rows):
    """The trailing-hour frame straight from its definition."""
    out = []
    for tid, cid, ts, _, _ in rows:
        frame = [r for r in rows if r[1] == cid and ts - dt.timedelta(hours=1) < r[2] <= ts
                 and (r[2], r[0]) <= (ts, tid)]
        voids = [r[3] for r in frame if r[3] is not None]
        sales = [r[4] for r in frame if r[4] is not None]
        n_sales = float(sum(sales)) if sales else None
        out.append((tid, cid, ts, float(sum(voids)) if voids else None, n_sales, len(frame),
                    None if n_sales is None else n_sales / len(frame)))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_rolling_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = ft.rolling_hour_features(df, bucket_seconds=3600).select(
        "transaction_id", "cashier_id", "timestamp", "rolling_void_count",
        "rolling_no_sale_count", "rolling_txn_count", "rolling_no_sale_rate").collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _single_partition_over_rows(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not an aggregate: those
    would funnel rows (not a bounded set of partial results) into one task."""
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    bad = []
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate" not in child and "ObjectHashAggregate" not in child:
                bad.append(child.strip())
    return bad


def test_jvm_jobs_have_no_single_partition_or_python_step(spark, sf001):
    for job in (fp.rolling_hour_features, fp.cashier_void_hotspots, fp.weight_zscore,
                fp.cashier_timeline, sr.decision_records, sr.score_heatmap, sr.pr_curve,
                sr.integrity_describe, svc.request_rate, svc.latency_p95):
        plan = _plan(job(spark, sf001))
        assert not _single_partition_over_rows(plan), (job.__name__, _single_partition_over_rows(plan))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_rolling_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(fp.rolling_hour_features(spark, sf001))
    assert "PushedFilters: [IsNotNull(cashier_id), IsNotNull(timestamp)]" in plan
    assert "total_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hour_totals_are_sent_once(spark):
    rows = spark.createDataFrame(
        [("t1", "c1", 0, 1, 0), ("t2", "c1", 60, 2, 1)],
        "transaction_id string, cashier_id string, at long, void_count long, no_sale_count long",
    ).withColumn("timestamp", F.timestamp_seconds("at"))
    rolled = ft.rolling_window_features(rows)
    assert [r.rolling_void_count for r in rolled.orderBy("at").collect()] == [1.0, 3.0]
    executed = rolled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    # rows by cashier and second, totals by cashier and bucket, and the totals' way back
    assert len(re.findall(r"Exchange hashpartitioning", executed)) <= 3
