"""Reports over the score log: served decisions, batch and serving anomaly
risks, holdout integrity, classifier evaluation and tier monitoring.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the test suite compares the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scoring as fx
from ..operators import decisions as dec
from ..operators import evaluation as ev
from ..operators import holdout as ho
from ..operators import monitoring as mon
from ..session import new_run_folder
from ..sources.tables import score_log


def decision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served decision (rounded score, level, action) per scoring event."""
    return dec.decision_records(score_log(spark, data_dir))


def decision_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served decisions as JSON response messages for message sinks."""
    return dec.decision_messages(score_log(spark, data_dir))


def anomaly_risk_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving anomaly risk per scoring event: clip(0.5 - raw, 0, 1)."""
    s = score_log(spark, data_dir)
    return s.select("score_id", fx.nan_to_null("iso_raw").alias("iso_raw"),
                    fx.anomaly_risk_clipped("iso_raw").alias("iso_risk"))


def anomaly_risk_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch anomaly risk: raw scores rescaled over the whole log."""
    return ho.with_minmax_risk(score_log(spark, data_dir)).select("score_id", "iso_raw", "iso_risk")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ho.scored_holdout(score_log(spark, data_dir))


def scored_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled scoring events with both risks and the integrity score,
    written as a table (under a fresh workspace folder by default)."""
    out_dir = out_dir or new_run_folder(spark, "scored_holdout")
    _holdout(spark, data_dir).drop("model_version").write.mode("errorifexists").parquet(
        f"{out_dir}/scored_holdout")
    return spark.read.parquet(f"{out_dir}/scored_holdout")


def integrity_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of integrity per label."""
    return ho.integrity_describe(_holdout(spark, data_dir))


def mean_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean integrity of fraud and of legitimate rows."""
    return ho.mean_integrity(_holdout(spark, data_dir))


def low_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with integrity below 50."""
    return ho.low_integrity(_holdout(spark, data_dir))


def unlabelled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate-labelled rows the forest finds highly anomalous."""
    return ho.unlabelled_anomalies(_holdout(spark, data_dir))


def review_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five worst low-integrity rows and five most anomalous unlabelled rows."""
    return ho.review_examples(_holdout(spark, data_dir))


def integrity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate integrity percentiles per model version and label."""
    return ho.integrity_quantiles_approx(_holdout(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support of served probabilities."""
    return ev.classification_report(score_log(spark, data_dir), threshold=threshold)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct served probability."""
    return ev.pr_curve(score_log(spark, data_dir)).select(
        "threshold", "tp", "fp", "precision", "recall")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-sum average precision of served probabilities."""
    return ev.average_precision(score_log(spark, data_dir))


def average_precision_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision, positives, rows and fraud rate per model version."""
    ap = ev.average_precision(score_log(spark, data_dir), group=["model_version"])
    return ap.withColumn("fraud_rate", F.col("positives") / F.col("rows"))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions and share per risk tier."""
    return dec.tier_counts(dec.with_decisions(score_log(spark, data_dir)))


def tier_counts_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions and share per risk tier for each model version."""
    return dec.tier_counts(dec.with_decisions(score_log(spark, data_dir)), by=["model_version"])


def cashier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cashier tier counts and mean risk, worst first."""
    return dec.cashier_risk_summary(score_log(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of unrounded risk scores."""
    return dec.score_histogram(dec.with_decisions(score_log(spark, data_dir)))


def score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second bucket rates over 5-minute windows every 5 seconds."""
    return mon.score_heatmap(dec.with_decisions(score_log(spark, data_dir)))


def cashier_daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cashier and UTC day: scorings, high-risk scorings and their share,
    and the mean unrounded score, to see whether a cashier's risk is rising."""
    d = dec.with_decisions(score_log(spark, data_dir))
    daily = d.groupBy("cashier_id", F.date_trunc("day", "scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("risk_level") == "High Risk").alias("high"),
        F.avg("s").alias("mean_risk"))
    return daily.withColumn("high_share", F.col("high") / F.col("scored"))


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and UTC hour: scorings, mean classifier probability
    and mean raw forest score (NaN and missing outputs left out), and the
    share of high-risk decisions, to catch a canary drifting from the
    current model."""
    d = dec.with_decisions(score_log(spark, data_dir))
    return d.groupBy("model_version", F.date_trunc("hour", "scored_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(fx.nan_to_null("xgb_prob")).alias("mean_prob"),
        F.avg(fx.nan_to_null("iso_raw")).alias("mean_iso_raw"),
        (F.count_if(F.col("risk_level") == "High Risk") / F.count(F.lit(1))).alias("high_share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

_DECISION_CTE = """
WITH base AS (
  SELECT *,
         CASE WHEN isfinite(xgb_prob) OR isinf(xgb_prob) THEN xgb_prob END AS p,
         CASE WHEN isfinite(iso_raw) OR isinf(iso_raw)
              THEN least(greatest(5e-1 - iso_raw, 0e0), 1e0) END AS r
  FROM score_log
), dec AS (
  SELECT *, (7e-1 * p + 3e-1 * r) * 1e2 AS s FROM base
), decided AS (
  SELECT *, round_even(s * 1e2, 0) / 1e2 AS risk_score,
         CASE WHEN s IS NULL THEN NULL WHEN s < 5e1 THEN 'Low Risk'
              WHEN s <= 8e1 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level,
         CASE WHEN s IS NULL THEN NULL WHEN s < 5e1 THEN 'Log only'
              WHEN s <= 8e1 THEN 'Flag for Dashboard' ELSE 'Trigger Alert' END AS action
  FROM dec
)
"""

DECISION_RECORDS_SQL = _DECISION_CTE + """
SELECT score_id, transaction_id, cashier_id, scored_at, risk_score, risk_level, action
FROM decided
"""

STREAM_ALERTS_SQL = _DECISION_CTE + """
SELECT score_id, scored_at, transaction_id, cashier_id, model_version, risk_score
FROM decided WHERE risk_level = 'High Risk'
"""

ANOMALY_RISK_CLIPPED_SQL = """
SELECT score_id,
       CASE WHEN isfinite(iso_raw) OR isinf(iso_raw) THEN iso_raw END AS iso_raw,
       CASE WHEN isfinite(iso_raw) OR isinf(iso_raw)
            THEN least(greatest(5e-1 - iso_raw, 0e0), 1e0) END AS iso_risk
FROM score_log
"""

ANOMALY_RISK_MINMAX_SQL = """
WITH c AS (SELECT score_id, CASE WHEN isfinite(iso_raw) OR isinf(iso_raw) THEN iso_raw END AS raw
           FROM score_log),
b AS (SELECT min(raw) AS lo, max(raw) AS hi FROM c)
SELECT score_id, raw AS iso_raw,
       CASE WHEN raw IS NULL THEN NULL WHEN hi = lo THEN 0e0
            ELSE 1e0 - (raw - lo) / (hi - lo) END AS iso_risk
FROM c, b
"""

_HOLDOUT_CTE = """
WITH h AS (
  SELECT score_id, transaction_id, model_version, is_fraud AS is_fraud_true,
         CASE WHEN isfinite(xgb_prob) OR isinf(xgb_prob) THEN xgb_prob END AS xgb_prob,
         CASE WHEN isfinite(iso_raw) OR isinf(iso_raw) THEN iso_raw END AS iso_scores_raw
  FROM score_log WHERE is_fraud IS NOT NULL
), b AS (SELECT min(iso_scores_raw) AS lo, max(iso_scores_raw) AS hi FROM h),
r AS (
  SELECT h.*, CASE WHEN iso_scores_raw IS NULL THEN NULL WHEN hi = lo THEN 0e0
                   ELSE 1e0 - (iso_scores_raw - lo) / (hi - lo) END AS iso_risk
  FROM h, b
), holdout AS (
  SELECT *, CASE WHEN xgb_prob IS NULL OR iso_risk IS NULL THEN NULL
                 ELSE 1e2 * (1e0 - least(greatest(7e-1 * xgb_prob + 3e-1 * iso_risk, 0e0), 1e0))
            END AS integrity_score
  FROM r
)
"""

SCORED_HOLDOUT_SQL = _HOLDOUT_CTE + """
SELECT score_id, transaction_id, is_fraud_true, xgb_prob, iso_scores_raw, iso_risk, integrity_score
FROM holdout
"""

INTEGRITY_DESCRIBE_SQL = _HOLDOUT_CTE + """
SELECT is_fraud_true, count(*) AS count, avg(integrity_score) AS mean,
       stddev_samp(integrity_score) AS std, min(integrity_score) AS min,
       quantile_cont(integrity_score, 0.25) AS p25, quantile_cont(integrity_score, 0.5) AS p50,
       quantile_cont(integrity_score, 0.75) AS p75, max(integrity_score) AS max
FROM holdout WHERE integrity_score IS NOT NULL GROUP BY is_fraud_true
"""

MEAN_INTEGRITY_SQL = _HOLDOUT_CTE + """
SELECT avg(CASE WHEN is_fraud_true = 1 THEN integrity_score END) AS mean_integrity_score_fraud,
       avg(CASE WHEN is_fraud_true = 0 THEN integrity_score END) AS mean_integrity_score_legit
FROM holdout
"""

LOW_INTEGRITY_SQL = _HOLDOUT_CTE + """
SELECT score_id, transaction_id, xgb_prob, iso_risk, integrity_score, is_fraud_true
FROM holdout WHERE integrity_score < 5e1
"""

UNLABELLED_ANOMALIES_SQL = _HOLDOUT_CTE + """
SELECT score_id, transaction_id, xgb_prob, iso_risk, integrity_score,
       count(*) OVER () AS found
FROM holdout WHERE is_fraud_true = 0 AND iso_risk > 8e-1
"""

REVIEW_EXAMPLES_SQL = _HOLDOUT_CTE + """
, lo AS (
  SELECT 'low_integrity' AS example_set,
         row_number() OVER (ORDER BY integrity_score, score_id) AS rank,
         score_id, transaction_id, xgb_prob, iso_risk, integrity_score
  FROM holdout WHERE integrity_score < 5e1
), an AS (
  SELECT 'unlabelled_anomaly' AS example_set,
         row_number() OVER (ORDER BY iso_risk DESC, score_id) AS rank,
         score_id, transaction_id, xgb_prob, iso_risk, integrity_score
  FROM holdout WHERE is_fraud_true = 0 AND iso_risk > 8e-1
)
SELECT example_set, CAST(rank AS INTEGER) AS rank, score_id, transaction_id, xgb_prob,
       iso_risk, integrity_score
FROM (SELECT * FROM lo WHERE rank <= 5 UNION ALL SELECT * FROM an WHERE rank <= 5)
"""

CLASSIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT count_if(is_fraud = 1 AND xgb_prob > 5e-1) AS tp,
         count_if(is_fraud = 0 AND xgb_prob > 5e-1) AS fp,
         count_if(is_fraud = 1 AND NOT xgb_prob > 5e-1) AS fn,
         count_if(is_fraud = 0 AND NOT xgb_prob > 5e-1) AS tn
  FROM score_log WHERE is_fraud IS NOT NULL AND xgb_prob IS NOT NULL AND (isfinite(xgb_prob) OR isinf(xgb_prob))
), m AS (
  SELECT *, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0e0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0e0 ELSE tn / (tn + fp) END AS r0,
    tp + fp + fn > 0 AS has1, tn + fn + fp > 0 AS has0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0e0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0e0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CAST(has0 AS INTEGER) + CAST(has1 AS INTEGER) AS k
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, tn + fp AS support FROM f WHERE has0
UNION ALL
SELECT '1', p1, r1, f1, tp + fn FROM f WHERE has1
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0e0 END, n FROM f
UNION ALL
SELECT 'macro avg',
  ((CASE WHEN has0 THEN p0 ELSE 0 END) + (CASE WHEN has1 THEN p1 ELSE 0 END)) / nullif(k, 0),
  ((CASE WHEN has0 THEN r0 ELSE 0 END) + (CASE WHEN has1 THEN r1 ELSE 0 END)) / nullif(k, 0),
  ((CASE WHEN has0 THEN f0 ELSE 0 END) + (CASE WHEN has1 THEN f1 ELSE 0 END)) / nullif(k, 0), n FROM f
UNION ALL
SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n, 0),
  (r0 * (tn + fp) + r1 * (tp + fn)) / nullif(n, 0), (f0 * (tn + fp) + f1 * (tp + fn)) / nullif(n, 0), n
FROM f
"""

_PR_CTE = """
WITH rows AS (
  SELECT model_version, is_fraud, xgb_prob FROM score_log
  WHERE is_fraud IS NOT NULL AND xgb_prob IS NOT NULL AND (isfinite(xgb_prob) OR isinf(xgb_prob))
), t AS (
  SELECT model_version, xgb_prob AS threshold, count_if(is_fraud = 1) AS pos_at,
         count_if(is_fraud <> 1) AS neg_at
  FROM rows GROUP BY ALL
), c AS (
  SELECT *, sum(pos_at) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS tp,
            sum(neg_at) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS fp,
            sum(pos_at) OVER (PARTITION BY model_version) AS positives
  FROM t
)
"""

PR_CURVE_SQL = """
WITH rows AS (
  SELECT is_fraud, xgb_prob FROM score_log
  WHERE is_fraud IS NOT NULL AND xgb_prob IS NOT NULL AND (isfinite(xgb_prob) OR isinf(xgb_prob))
), t AS (
  SELECT xgb_prob AS threshold, count_if(is_fraud = 1) AS pos_at, count_if(is_fraud <> 1) AS neg_at
  FROM rows GROUP BY ALL
), c AS (
  SELECT *, sum(pos_at) OVER (ORDER BY threshold DESC) AS tp,
            sum(neg_at) OVER (ORDER BY threshold DESC) AS fp,
            sum(pos_at) OVER () AS positives
  FROM t
)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS precision, CASE WHEN positives > 0 THEN tp / positives END AS recall
FROM c
"""

AVERAGE_PRECISION_SQL = """
WITH rows AS (
  SELECT is_fraud, xgb_prob FROM score_log
  WHERE is_fraud IS NOT NULL AND xgb_prob IS NOT NULL AND (isfinite(xgb_prob) OR isinf(xgb_prob))
), t AS (
  SELECT xgb_prob AS threshold, count_if(is_fraud = 1) AS pos_at, count_if(is_fraud <> 1) AS neg_at
  FROM rows GROUP BY ALL
), c AS (
  SELECT *, sum(pos_at) OVER (ORDER BY threshold DESC) AS tp,
            sum(neg_at) OVER (ORDER BY threshold DESC) AS fp,
            sum(pos_at) OVER () AS positives
  FROM t
)
SELECT CASE WHEN max(positives) > 0 THEN sum(pos_at * tp / (tp + fp)) / max(positives) END
         AS average_precision,
       CAST(max(positives) AS BIGINT) AS positives, CAST(max(tp + fp) AS BIGINT) AS rows
FROM c
"""

AVERAGE_PRECISION_BY_VERSION_SQL = _PR_CTE + """
SELECT model_version,
       CASE WHEN max(positives) > 0 THEN sum(pos_at * tp / (tp + fp)) / max(positives) END
         AS average_precision,
       CAST(max(positives) AS BIGINT) AS positives, CAST(max(tp + fp) AS BIGINT) AS rows,
       max(positives) / max(tp + fp) AS fraud_rate
FROM c GROUP BY model_version
"""

TIER_COUNTS_SQL = _DECISION_CTE + """
SELECT risk_level, action, count(*) AS decisions,
       count(*) / sum(count(*)) OVER () AS share
FROM decided WHERE risk_level IS NOT NULL GROUP BY risk_level, action
"""

TIER_COUNTS_BY_VERSION_SQL = _DECISION_CTE + """
SELECT model_version, risk_level, action, count(*) AS decisions,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM decided WHERE risk_level IS NOT NULL GROUP BY model_version, risk_level, action
"""

CASHIER_RISK_SUMMARY_SQL = _DECISION_CTE + """
SELECT cashier_id, count(*) AS scored,
       count_if(risk_level = 'Low Risk') AS low, count_if(risk_level = 'Medium Risk') AS medium,
       count_if(risk_level = 'High Risk') AS high, count_if(risk_level IS NULL) AS unscored,
       avg(s) AS mean_risk, count_if(risk_level = 'High Risk') / count(*) AS high_share
FROM decided GROUP BY cashier_id ORDER BY high DESC, cashier_id
"""

SCORE_HISTOGRAM_SQL = _DECISION_CTE + """
, bounds AS (
  SELECT b AS bound, CAST(b AS VARCHAR) AS le FROM range(0, 101, 10) t(b)
  UNION ALL SELECT NULL, '+Inf'
)
SELECT le,
       (SELECT count(*) FROM decided WHERE s IS NOT NULL AND (bound IS NULL OR s <= bound))
         AS cumulative_count,
       (SELECT count(s) FROM decided) AS total_count,
       (SELECT coalesce(sum(s), 0e0) FROM decided) AS score_sum
FROM bounds
"""

SCORE_HEATMAP_SQL = _DECISION_CTE + """
, scored AS (
  SELECT s, CAST(floor(epoch_us(scored_at) / 5000000) AS BIGINT) * 5 AS pane,
         CASE WHEN s <= 0 THEN '0' WHEN s <= 10 THEN '10' WHEN s <= 20 THEN '20'
              WHEN s <= 30 THEN '30' WHEN s <= 40 THEN '40' WHEN s <= 50 THEN '50'
              WHEN s <= 60 THEN '60' WHEN s <= 70 THEN '70' WHEN s <= 80 THEN '80'
              WHEN s <= 90 THEN '90' WHEN s <= 100 THEN '100' ELSE '+Inf' END AS le
  FROM decided WHERE s IS NOT NULL
), win AS (
  SELECT pane - 5 * k AS ws, le FROM scored, range(0, 60) r(k)
), starts AS (SELECT DISTINCT ws FROM win),
cnt AS (SELECT ws, le, count(*) AS c FROM win GROUP BY ws, le),
labels AS (
  SELECT unnest(['0','10','20','30','40','50','60','70','80','90','100','+Inf']) AS le
)
SELECT to_timestamp(st.ws) AS window_start, to_timestamp(st.ws + 300) AS window_end, l.le,
       coalesce(cnt.c, 0) / 3e2 AS rate
FROM starts st CROSS JOIN labels l LEFT JOIN cnt ON cnt.ws = st.ws AND cnt.le = l.le
"""

CASHIER_DAILY_RISK_TREND_SQL = _DECISION_CTE + """
SELECT cashier_id, timezone('UTC', date_trunc('day', timezone('UTC', scored_at))) AS day,
       count(*) AS scored, count_if(risk_level = 'High Risk') AS high, avg(s) AS mean_risk,
       count_if(risk_level = 'High Risk') / count(*) AS high_share
FROM decided GROUP BY ALL
"""

MODEL_VERSION_DRIFT_SQL = _DECISION_CTE + """
SELECT model_version, timezone('UTC', date_trunc('hour', timezone('UTC', scored_at))) AS hour,
       count(*) AS scored, avg(p) AS mean_prob,
       avg(CASE WHEN isfinite(iso_raw) OR isinf(iso_raw) THEN iso_raw END) AS mean_iso_raw,
       count_if(risk_level = 'High Risk') / count(*) AS high_share
FROM decided GROUP BY ALL
"""
