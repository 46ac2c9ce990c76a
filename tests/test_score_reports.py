"""Score-log reports against their DuckDB reference SQL, on the regular
tables and on the copy with nulls, NaNs and repeated rows."""

from __future__ import annotations

import pytest

from tillguard.plans import score_reports as sr

CASES = [
    ("decision_records", sr.DECISION_RECORDS_SQL),
    ("anomaly_risk_clipped", sr.ANOMALY_RISK_CLIPPED_SQL),
    ("anomaly_risk_minmax", sr.ANOMALY_RISK_MINMAX_SQL),
    ("scored_holdout", sr.SCORED_HOLDOUT_SQL),
    ("integrity_describe", sr.INTEGRITY_DESCRIBE_SQL),
    ("mean_integrity", sr.MEAN_INTEGRITY_SQL),
    ("low_integrity", sr.LOW_INTEGRITY_SQL),
    ("unlabelled_anomalies", sr.UNLABELLED_ANOMALIES_SQL),
    ("review_examples", sr.REVIEW_EXAMPLES_SQL),
    ("classification_report", sr.CLASSIFICATION_REPORT_SQL),
    ("pr_curve", sr.PR_CURVE_SQL),
    ("average_precision", sr.AVERAGE_PRECISION_SQL),
    ("average_precision_by_version", sr.AVERAGE_PRECISION_BY_VERSION_SQL),
    ("tier_counts", sr.TIER_COUNTS_SQL),
    ("tier_counts_by_version", sr.TIER_COUNTS_BY_VERSION_SQL),
    ("cashier_risk_summary", sr.CASHIER_RISK_SUMMARY_SQL),
    ("score_histogram", sr.SCORE_HISTOGRAM_SQL),
    ("score_heatmap", sr.SCORE_HEATMAP_SQL),
    ("cashier_daily_risk_trend", sr.CASHIER_DAILY_RISK_TREND_SQL),
    ("model_version_drift", sr.MODEL_VERSION_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, compare, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(sr, name)(spark, data_dir)
    compare(df, sql, data_dir, rel=1e-9, abs_=1e-7)


def test_decision_message_is_json_of_decision(spark, sf001):
    import json
    msgs = {r.score_id: json.loads(r.message)
            for r in sr.decision_messages(spark, sf001).collect()}
    recs = [r for r in sr.decision_records(spark, sf001).collect() if r.risk_score is not None]
    assert len(msgs) == len({r.score_id for r in recs})
    for r in recs:
        m = msgs[r.score_id]
        assert set(m) == {"transaction_id", "risk_score", "risk_level", "action"}
        assert m["transaction_id"] == r.transaction_id
        assert m["risk_score"] == r.risk_score and m["risk_level"] == r.risk_level


def test_integrity_quantiles_within_rank_error(spark, odd):
    """Each value is one of its group's scores, and some rank of it lies
    within 0.01 * n of q * n."""
    from tillguard.operators import holdout as ho
    holdout = ho.scored_holdout(sr.score_log(spark, odd)).collect()
    groups = {}
    for r in holdout:
        if r.integrity_score is not None:
            groups.setdefault((r.model_version, r.is_fraud_true), []).append(r.integrity_score)
    rows = sr.integrity_quantiles_approx(spark, odd).collect()
    assert len(rows) == 7 * len(groups)
    for r in rows:
        vals = sorted(groups[(r.model_version, r.is_fraud_true)])
        n = len(vals)
        assert r.n == n and r.value in vals
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
