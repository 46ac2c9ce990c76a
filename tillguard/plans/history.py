"""Jobs that split, sample and seed the raw transaction export: the
chronological history/live split and its publication, the stratified
train/test split and class weight, exact samples, exclusion of sampled
rows and planting of labelled fraud patterns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import injection as inj
from ..operators import sampling as smp
from ..session import new_run_folder
from ..sources import files
from ..sources.tables import transactions

log = logging.getLogger(__name__)


def publish_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Split the export by time and publish both parts: history as header
    CSV with the nine columns, live as JSON records with whole-second
    timestamps, both gzipped, and the positioned split as Parquet.  Returns the paths and
    the total, history and live row counts."""
    out_dir = out_dir or new_run_folder(spark, "split_history_live")
    tx = transactions(spark, data_dir)
    split = smp.chronological_split(tx)
    split.write.mode("errorifexists").parquet(f"{out_dir}/split")
    stored = spark.read.parquet(f"{out_dir}/split")
    history = stored.where(F.col("split") == "history").select(*S.TRANSACTION_COLUMNS)
    live = stored.where(F.col("split") == "live").select(*S.TRANSACTION_COLUMNS)
    files.write_csv(history, f"{out_dir}/history_csv", compression="gzip")
    files.write_json_records(live, f"{out_dir}/live_json", compression="gzip")
    counts = {k: v for k, v in smp.split_counts(stored.count())}
    return {"dir": out_dir, "split": f"{out_dir}/split", "history": f"{out_dir}/history_csv",
            "live": f"{out_dir}/live_json", "total": counts[None],
            "history_rows": counts["history"], "live_rows": counts["live"]}


def split_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and split of every export row, after publishing both parts
    and reporting the row counts."""
    out = publish_split(spark, data_dir)
    log.info("split %s: %d rows, %d history, %d live", data_dir, out["total"],
             out["history_rows"], out["live_rows"])
    return spark.read.parquet(out["split"]).select("position", "transaction_id", "timestamp", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and rows per split; they follow from the row count."""
    n = transactions(spark, data_dir).count()
    return spark.createDataFrame(smp.split_counts(n), "split string, rows long")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split that keeps the fraud ratio."""
    return smp.stratified_split(transactions(spark, data_dir)).select(
        "transaction_id", "is_fraud", "split")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives per positive in the training part of the stratified split;
    it follows from the label counts alone."""
    quotas, counts = smp.stratified_test_sizes(transactions(spark, data_dir))
    neg = counts.get(0, 0) - quotas.get(0, 0)
    pos = counts.get(1, 0) - quotas.get(1, 0)
    ratio = float(neg) / pos if pos else None
    return spark.createDataFrame([(neg, pos, ratio)],
                                 "train_negatives long, train_positives long, "
                                 "class_imbalance_ratio double")


def exact_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                 seed: int = S.SEED) -> DataFrame:
    """Exactly floor(n * fraction) transaction rows, repeatable for a seed."""
    return smp.exact_sample(transactions(spark, data_dir), fraction, seed)


def exclude_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                 seed: int = S.SEED) -> DataFrame:
    """Transactions whose id is not in the exact sample."""
    tx = transactions(spark, data_dir)
    return smp.exclude_rows(tx, smp.exact_sample(tx, fraction, seed))


def plant_fraud_patterns(spark: SparkSession, data_dir: str, seed: int = S.SEED) -> DataFrame:
    """Every transaction, with labelled fraud patterns planted into a
    seeded, disjoint selection of rows."""
    return inj.plant_patterns(transactions(spark, data_dir), seed).select(
        *S.TRANSACTION_COLUMNS, "planted")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SPLIT_HISTORY_LIVE_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, transaction_id NULLS LAST) AS position,
         transaction_id, "timestamp", count(*) OVER () AS n
  FROM pos_transactions
)
SELECT position, transaction_id, "timestamp",
       CASE WHEN position <= (4 * n) // 5 THEN 'history' ELSE 'live' END AS split
FROM r
"""

SPLIT_COUNTS_SQL = """
WITH c AS (SELECT count(*) AS n FROM pos_transactions)
SELECT 'history' AS split, (4 * n) // 5 AS rows FROM c
UNION ALL SELECT 'live', n - (4 * n) // 5 FROM c
UNION ALL SELECT NULL, n FROM c
"""

CLASS_WEIGHT_SQL = """
WITH c AS (SELECT is_fraud, count(*) AS n_l FROM pos_transactions GROUP BY is_fraud),
t AS (SELECT sum(n_l) AS n, CAST(ceil(sum(n_l) / 5) AS BIGINT) AS tt FROM c),
q AS (
  SELECT is_fraud, n_l, (tt * n_l) // n AS base, (tt * n_l) % n AS rem, tt, n FROM c, t
), r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, CAST(is_fraud AS VARCHAR)) AS k,
         tt - sum(base) OVER () AS missing
  FROM q
), test AS (SELECT is_fraud, n_l, base + CASE WHEN k <= missing THEN 1 ELSE 0 END AS t_l FROM r)
SELECT coalesce(sum(CASE WHEN is_fraud = 0 THEN n_l - t_l END), 0) AS train_negatives,
       coalesce(sum(CASE WHEN is_fraud = 1 THEN n_l - t_l END), 0) AS train_positives,
       sum(CASE WHEN is_fraud = 0 THEN n_l - t_l END)
         / nullif(sum(CASE WHEN is_fraud = 1 THEN n_l - t_l END), 0) AS class_imbalance_ratio
FROM test
"""
