"""Feature jobs over the raw transaction history: rolling features, the
cashier profile and z-scores, the ordered cashier timeline, the feature
table with its profile, model inputs, void hotspots and table profiling."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import features as ft
from ..operators.columns import conform_columns
from ..operators.ranking import with_positions
from ..session import new_run_folder
from ..sources.files import read_csv
from ..sources.tables import transactions
from .history import publish_split


def rolling_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour voids, no-sales, transactions and no-sale rate per row."""
    out = ft.rolling_hour_features(transactions(spark, data_dir))
    return out.select("transaction_id", "cashier_id", "timestamp", "rolling_void_count",
                      "rolling_no_sale_count", "rolling_txn_count", "rolling_no_sale_rate")


def void_item_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voids per basket item with the serving rule for empty baskets."""
    return ft.with_void_item_ratio(transactions(spark, data_dir)).select(
        "transaction_id", "item_count", "void_count", "void_item_ratio")


def write_profile(profile: DataFrame, path: str) -> DataFrame:
    """Store a cashier profile for scoring jobs and return the stored copy."""
    profile.write.mode("errorifexists").parquet(path)
    return read_profile(profile.sparkSession, path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored cashier profile."""
    return spark.read.schema("cashier_id string, cashier_mean_weight_var double, "
                             "cashier_std_weight_var double").parquet(path)


def cashier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cashier weight mean and sample deviation, stored as a table."""
    profile = ft.cashier_profile(transactions(spark, data_dir))
    return write_profile(profile, new_run_folder(spark, "cashier_profile") + "/profile")


def weight_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each history row's weight against its cashier's profile."""
    tx = transactions(spark, data_dir)
    rows = tx.where(F.col("cashier_id").isNotNull())
    scored = ft.with_weight_zscore(rows, ft.cashier_profile(tx))
    return scored.select("transaction_id", "cashier_id", "weight_variance",
                         "weight_variance_zscore")


def cashier_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cashier's transactions numbered in (time, id) order.  The
    numbering is range-partitioned on (cashier, time, id), so a hot cashier
    is numbered by many tasks."""
    tx = transactions(spark, data_dir).where(
        F.col("cashier_id").isNotNull() & F.col("timestamp").isNotNull())
    seq = with_positions(tx.select("cashier_id", "timestamp", "transaction_id"),
                         ["timestamp", "transaction_id"], ["cashier_id"], "seq")
    return seq.select("cashier_id", "seq", "timestamp", "transaction_id")


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw history to the 14-column feature table and the cashier profile."""
    return write_feature_table(transactions(spark, data_dir), out_dir)


#: Source columns without which a feature can't be made; other columns need only themselves.
FEATURE_SOURCES = {
    "rolling_void_count": ("void_count",), "rolling_no_sale_count": ("no_sale_count",),
    "rolling_no_sale_rate": ("no_sale_count",), "void_item_ratio": ("void_count", "item_count"),
    "weight_variance_zscore": ("weight_variance",),
}


def features_from_published_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """The feature table made from a published history CSV (by default, the
    split is published first), so that no live transaction enters a frame or a
    profile.

    The file must have ids, cashiers and times.  Features for which it lacks a
    column are 0 in every row, and a warning names them."""
    rows = read_csv(spark, history or publish_split(spark, data_dir)["history"])
    lacking = {f.name: f.dataType for f in S.TRANSACTIONS if f.name not in rows.columns}
    if needed := lacking.keys() & {"transaction_id", "cashier_id", "timestamp"}:
        raise ValueError(f"the history file lacks {', '.join(sorted(needed))}")
    out = write_feature_table(rows.withColumns({c: F.lit(None).cast(t) for c, t in lacking.items()}))
    kinds = {f.name: f.dataType for f in out.schema}
    whole = [c for c in out.columns if not lacking.keys() & {c, *FEATURE_SOURCES.get(c, ())}]
    return conform_columns(out.select(*whole), S.FEATURE_COLUMNS).select(
        *[F.col(c).cast(kinds[c]) for c in S.FEATURE_COLUMNS])


def write_feature_table(tx: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Store the feature table and the cashier profile of raw transactions.

    Writes, under ``out_dir`` (a fresh workspace folder by default): the
    feature table ordered by cashier then time (range-partitioned, so files
    follow that order without a single-task sort), the profile, and the rows
    set aside for lacking a cashier or a time.  Returns the written table."""
    spark = tx.sparkSession
    out_dir = out_dir or new_run_folder(spark, "feature_table")
    feats, _ = ft.feature_table(tx, profile_path=f"{out_dir}/profile")
    order = [F.col("cashier_id"), F.col("timestamp"), F.col("transaction_id")]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # range partitioning samples its input first; keep the computed features
    # (memory, spilling to disk) so the windows run once, not twice
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (feats.repartitionByRange(n, *order).sortWithinPartitions(*order)
         .write.mode("errorifexists").parquet(f"{out_dir}/features"))
    finally:
        feats.unpersist()
    (tx.where(F.col("cashier_id").isNull() | F.col("timestamp").isNull())
     .withColumn("reason", F.when(F.col("cashier_id").isNull(), F.lit("missing cashier_id"))
                 .otherwise(F.lit("missing timestamp")))
     .write.mode("errorifexists").parquet(f"{out_dir}/set_aside"))
    return spark.read.parquet(f"{out_dir}/features")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model inputs in training order for complete feature rows."""
    feats, _ = ft.feature_table(transactions(spark, data_dir))
    return ft.model_inputs(feats)


def cashier_void_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cashier: peak voids within an hour, when, and weight unusualness."""
    tx = transactions(spark, data_dir)
    rolled = ft.rolling_hour_features(tx)
    scored = ft.with_weight_zscore(rolled, ft.cashier_profile(tx))
    return ft.void_hotspots(scored)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per fraud label."""
    counts = transactions(spark, data_dir).groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("rows"))
    # one row per label reaches this window
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("rows") / total)


def mean_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight discrepancy per fraud label."""
    return transactions(spark, data_dir).groupBy("is_fraud").agg(
        F.avg("weight_variance").alias("mean_weight_variance"))


def column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest item count, basket amount and weight discrepancy."""
    return transactions(spark, data_dir).agg(
        F.max("item_count").alias("max_item_count"),
        F.max("total_amount").alias("max_total_amount"),
        F.max("weight_variance").alias("max_weight_variance"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The rolling frame is stated as a self-join, which
# is independent of the window formulation used on Spark.

_ROLLING_CTE = """
WITH k AS (
  SELECT row_number() OVER () AS rid, * FROM pos_transactions
  WHERE cashier_id IS NOT NULL AND "timestamp" IS NOT NULL
), rolled AS (
  SELECT a.rid,
         CASE WHEN count(b.void_count) > 0 THEN CAST(sum(b.void_count) AS DOUBLE) END
           AS rolling_void_count,
         CASE WHEN count(b.no_sale_count) > 0 THEN CAST(sum(b.no_sale_count) AS DOUBLE) END
           AS rolling_no_sale_count,
         count(*) AS rolling_txn_count
  FROM k a JOIN k b
    ON a.cashier_id = b.cashier_id
   AND b."timestamp" > a."timestamp" - INTERVAL 1 HOUR
   AND (b."timestamp" < a."timestamp"
        OR (b."timestamp" = a."timestamp" AND b.transaction_id <= a.transaction_id))
  GROUP BY a.rid
), feat AS (
  SELECT k.*, r.rolling_void_count, r.rolling_no_sale_count, r.rolling_txn_count,
         r.rolling_no_sale_count / r.rolling_txn_count AS rolling_no_sale_rate
  FROM k JOIN rolled r USING (rid)
)
"""

_PROFILE_CTE = """
, prof AS (
  SELECT cashier_id, avg(weight_variance) AS m, stddev_samp(weight_variance) AS sd
  FROM {source} WHERE cashier_id IS NOT NULL GROUP BY cashier_id
)
"""

_ZSCORE = """CASE WHEN x.weight_variance IS NULL THEN NULL WHEN p.m IS NULL THEN 0e0
     ELSE (x.weight_variance - p.m) / (CASE WHEN p.sd IS NULL OR p.sd = 0 THEN 1e0 ELSE p.sd END)
     END"""

ROLLING_HOUR_FEATURES_SQL = _ROLLING_CTE + """
SELECT transaction_id, cashier_id, "timestamp", rolling_void_count, rolling_no_sale_count,
       rolling_txn_count, rolling_no_sale_rate
FROM feat
"""

VOID_ITEM_RATIO_SQL = """
SELECT transaction_id, item_count, void_count,
       CASE WHEN item_count > 0 THEN void_count / item_count ELSE 0e0 END AS void_item_ratio
FROM pos_transactions
"""

CASHIER_PROFILE_SQL = """
SELECT cashier_id, avg(weight_variance) AS cashier_mean_weight_var,
       stddev_samp(weight_variance) AS cashier_std_weight_var
FROM pos_transactions WHERE cashier_id IS NOT NULL GROUP BY cashier_id
"""

WEIGHT_ZSCORE_SQL = "WITH t AS (SELECT 1)" + _PROFILE_CTE.format(source="pos_transactions") + f"""
SELECT x.transaction_id, x.cashier_id, x.weight_variance, {_ZSCORE} AS weight_variance_zscore
FROM pos_transactions x LEFT JOIN prof p ON x.cashier_id = p.cashier_id
WHERE x.cashier_id IS NOT NULL
"""

CASHIER_TIMELINE_SQL = """
SELECT cashier_id,
       row_number() OVER (PARTITION BY cashier_id ORDER BY "timestamp", transaction_id) AS seq,
       "timestamp", transaction_id
FROM pos_transactions WHERE cashier_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

_FEATURE_CTE = _ROLLING_CTE + _PROFILE_CTE.format(source="k") + f"""
, features AS (
  SELECT x.transaction_id, x.cashier_id, x."timestamp", x.is_fraud, x.item_count, x.total_amount,
         x.void_count, x.no_sale_count, x.weight_variance, x.rolling_void_count,
         x.rolling_no_sale_count, x.rolling_no_sale_rate,
         CASE WHEN x.item_count > 0 THEN x.void_count / x.item_count ELSE 0e0 END AS void_item_ratio,
         {_ZSCORE} AS weight_variance_zscore,
         x.rolling_txn_count
  FROM feat x LEFT JOIN prof p ON x.cashier_id = p.cashier_id
)
"""

BUILD_FEATURE_TABLE_SQL = _FEATURE_CTE + """
SELECT transaction_id, cashier_id, "timestamp", is_fraud, item_count, total_amount, void_count,
       no_sale_count, weight_variance, rolling_void_count, rolling_no_sale_count,
       rolling_no_sale_rate, void_item_ratio, weight_variance_zscore
FROM features
"""

FEATURES_FROM_PUBLISHED_HISTORY_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" NULLS LAST, transaction_id) AS position, count(*) OVER () AS n
  FROM main.pos_transactions
), pos_transactions AS (
  SELECT * EXCLUDE (position, n) FROM ordered WHERE position <= (4 * n) // 5
)
SELECT * FROM (""" + BUILD_FEATURE_TABLE_SQL + ")"

MODEL_INPUTS_SQL = _FEATURE_CTE + """
SELECT transaction_id, is_fraud,
       [CAST(item_count AS DOUBLE), total_amount, CAST(void_count AS DOUBLE),
        CAST(no_sale_count AS DOUBLE), weight_variance, rolling_void_count, rolling_no_sale_rate,
        void_item_ratio, weight_variance_zscore] AS features
FROM features
WHERE item_count IS NOT NULL AND total_amount IS NOT NULL AND void_count IS NOT NULL
  AND no_sale_count IS NOT NULL AND weight_variance IS NOT NULL
  AND rolling_void_count IS NOT NULL AND rolling_no_sale_rate IS NOT NULL
  AND void_item_ratio IS NOT NULL AND weight_variance_zscore IS NOT NULL
"""

CASHIER_VOID_HOTSPOTS_SQL = _ROLLING_CTE + _PROFILE_CTE.format(source="pos_transactions") + f"""
, z AS (
  SELECT x.*, {_ZSCORE} AS z FROM feat x LEFT JOIN prof p ON x.cashier_id = p.cashier_id
), peak AS (
  SELECT cashier_id, max(rolling_void_count) AS max_hour_voids FROM z GROUP BY cashier_id
)
SELECT z.cashier_id, max(peak.max_hour_voids) AS max_hour_voids,
       min(CASE WHEN z.rolling_void_count = peak.max_hour_voids THEN z."timestamp" END) AS peak_time,
       count(*) AS transactions, max(abs(z.z)) AS max_abs_zscore,
       count_if(z.is_fraud = 1) AS fraud_rows
FROM z JOIN peak USING (cashier_id)
GROUP BY z.cashier_id
ORDER BY max_hour_voids DESC NULLS LAST, z.cashier_id
"""

LABEL_DISTRIBUTION_SQL = """
SELECT is_fraud, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM pos_transactions GROUP BY is_fraud
"""

MEAN_BY_LABEL_SQL = """
SELECT is_fraud, avg(weight_variance) AS mean_weight_variance FROM pos_transactions GROUP BY is_fraud
"""

COLUMN_MAXIMA_SQL = """
SELECT max(item_count) AS max_item_count, max(total_amount) AS max_total_amount,
       max(weight_variance) AS max_weight_variance
FROM pos_transactions
"""
