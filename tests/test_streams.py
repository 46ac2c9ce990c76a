"""Streams equal their batch jobs, also when the input arrives as several
files over several micro-batches and the query is stopped and resumed."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tablecheck import assert_same_rows, spark_rows
from tillguard.plans import score_reports as sr
from tillguard.plans import service_reports as svc
from tillguard.streaming import monitoring as smon


def _split_source(data_dir: str, table: str, parts: int = 4, shuffle: bool = False):
    """Copy a table into ``parts`` files; returns (folder, list of files)."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    if shuffle:
        import numpy as np
        order = np.random.default_rng(3).permutation(t.num_rows)
        t = t.take(order)
    n = t.num_rows
    return [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]


def _run_in_two_goes(run, spark, data_dir, table, shuffle=False):
    parts = _split_source(data_dir, table, shuffle=shuffle)
    src = tempfile.mkdtemp(prefix=f"{table}-src-")
    out = tempfile.mkdtemp(prefix=f"{table}-out-")
    for i, p in enumerate(parts[:2]):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    run(spark, src, out, max_files_per_trigger=1)
    for i, p in enumerate(parts[2:], start=2):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    return run(spark, src, out, max_files_per_trigger=1)


# The odd tables have rows that arrive days late, after newer files were read.
CASES = [
    (smon.run_tier_counts, sr.tier_counts, "score_log", False),
    (smon.run_histogram, sr.score_histogram, "score_log", False),
    (smon.run_heatmap, sr.score_heatmap, "score_log", False),
    (smon.run_request_rate, svc.request_rate, "request_log", False),
    (smon.run_latency_p95, svc.latency_p95, "request_log", False),
]


@pytest.mark.parametrize("run,batch,table,shuffle", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch_across_restart(spark, odd, run, batch, table, shuffle):
    got = _run_in_two_goes(run, spark, odd, table, shuffle)
    differ = got.exceptAll(batch(spark, odd)) if batch is sr.score_heatmap else None
    if differ is not None:  # about a million cells
        assert got.count() == batch(spark, odd).count() and differ.isEmpty()
    else:
        assert_same_rows(spark_rows(got), spark_rows(batch(spark, odd)), rel=1e-9, abs_=1e-9)


def test_heatmap_counts_late_rows_within_delay(spark, sf001):
    """Rows moved up to 30 minutes later in arrival order still count."""
    import pyarrow as pa
    t = pq.read_table(os.path.join(sf001, "score_log.parquet"))
    ts = t.column("scored_at").to_pylist()
    # every 7th row is delivered in the next file (at most ~30 min late here)
    late = [i for i in range(t.num_rows) if i % 7 == 0]
    on_time = [i for i in range(t.num_rows) if i % 7 != 0]
    half = len(on_time) // 2
    src = tempfile.mkdtemp(prefix="late-src-")
    out = tempfile.mkdtemp(prefix="late-out-")
    first = [i for i in on_time[:half]]
    second = [i for i in on_time[half:]] + [i for i in late if i < on_time[half]]
    rest = [i for i in late if i >= on_time[half]]
    for k, idx in enumerate([first, second, rest]):
        pq.write_table(t.take(pa.array(idx)), os.path.join(src, f"part-{k}.parquet"))
    assert max(ts) - min(ts) > __import__("datetime").timedelta(hours=1)
    got = smon.run_heatmap(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), spark_rows(sr.score_heatmap(spark, sf001)))


def test_alerts_are_high_risk_once(spark, odd):
    got = _run_in_two_goes(smon.run_alerts, spark, odd, "score_log")
    want = sr.decision_records(spark, odd).where("risk_level = 'High Risk'")
    want = want.join(sr.score_log(spark, odd).select("score_id", "model_version").dropDuplicates(),
                     "score_id").select("score_id", "scored_at", "transaction_id", "cashier_id",
                                        "model_version", "risk_score")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_very_late_record_joins_its_hour(spark):
    """A record 12 hours late gets its own frame and corrects its neighbour's."""
    import json

    from tillguard.streaming import rolling as sroll
    src, out = tempfile.mkdtemp(prefix="feed-src-"), tempfile.mkdtemp(prefix="feed-out-")

    def send(feed_id: int, at: str) -> None:  # a made-up till record
        payload = {"transaction_id": f"T{feed_id:06d}", "cashier_id": "C900", "timestamp": f"2026-04-01 {at}",
                   "item_count": 2, "total_amount": 5.0, "void_count": 1, "no_sale_count": 0, "weight_variance": 0.0}
        row = spark.createDataFrame([(feed_id, json.dumps(payload))], "feed_id long, payload string")
        row.selectExpr("feed_id", "timestamp'2026-04-02 00:00:00' AS received_at", "payload") \
            .coalesce(1).write.mode("append").parquet(src)
        sroll.run_stream_rolling(spark, src, out, max_files_per_trigger=1)

    for feed_id, at in ((2, "08:30:00"), (3, "21:00:00"), (1, "08:10:00")):
        send(feed_id, at)
    got = {r.feed_id: r.rolling_txn_count for r in sroll.read_stream_rolling(spark, out).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
