"""Per-cashier behaviour features: trailing-hour rolling counts, the
cashier weight profile, z-scores and the void ratio.

Trailing-hour frame of a row r at time t: rows of the same cashier with
time in (t - 1 h, t] whose (time, transaction id) is not after r's.  So a row
exactly one hour older is out, later rows with the same time are out unless
they share r's id too (exact repeats see each other).

How it scales
-------------
A sliding RANGE frame makes Spark re-aggregate the whole frame for every row,
which is quadratic in the rows per hour of a busy cashier.  Instead each
frame value is a difference of two *unbounded-preceding* running totals,
which Spark maintains incrementally (linear time):

    frame(r) = total(rows <= r in (time, id) order) - total(rows with time <= t - 1 h)

Rows are first totalled per cashier and distinct time, and the hour frame runs
over those totals, partitioned by (cashier, time bucket); each bucket also
receives a copy of the previous bucket's last hour, so every frame is complete
inside its partition.  Times are whole seconds, so a bucket of 6 hours holds at
most 21,600 totals and 3,600 copied ones, however many rows a shared till login
has.  Only rows that tie in time are ordered by id, within their own second.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import scoring as fx

_US = 1_000_000


def rolling_window_features(rows: DataFrame, sums: dict[str, str] | None = None,
                            count_name: str | None = "rolling_txn_count",
                            cashier: str = "cashier_id", ts: str = "timestamp",
                            tx_id: str = "transaction_id",
                            window_seconds: int = S.ROLLING_WINDOW_SECONDS,
                            bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Add trailing-window sums (NULL when the frame holds no non-null value)
    and the frame's row count.  Rows without cashier or time are dropped;
    every other row is kept once, with all its columns."""
    if sums is None:
        sums = {"rolling_void_count": "void_count", "rolling_no_sale_count": "no_sale_count"}
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    win_us, bucket_us = window_seconds * _US, bucket_seconds * _US
    kept = rows.where(F.col(cashier).isNotNull() & F.col(ts).isNotNull()).withColumn("_us", F.unix_micros(F.col(ts)))
    figures = {"_rows": F.count(F.lit(1))}
    for i, src in enumerate(sums.values()):
        figures |= {f"_n{i}": F.count(src), f"_s{i}": F.coalesce(F.sum(src), F.lit(0))}
    home = F.floor(F.col("_us") / F.lit(bucket_us))
    in_last_window = F.col("_us") > (home + 1) * F.lit(bucket_us) - F.lit(win_us)
    copies = F.when(in_last_window, F.array(home, home + 1)).otherwise(F.array(home))
    # sent to their buckets once: the totals and the frames over them need no further exchange
    placed = kept.select(cashier, "_us", *dict.fromkeys(sums.values()), home.alias("_home"),
                         F.explode(copies).alias("_bucket")).repartition(cashier, "_bucket")
    spread = placed.groupBy(cashier, "_bucket", "_home", "_us").agg(*[agg.alias(k) for k, agg in figures.items()])
    times = Window.partitionBy(cashier, "_bucket").orderBy("_us")
    before = times.rowsBetween(Window.unboundedPreceding, -1)
    too_old = times.rangeBetween(Window.unboundedPreceding, -win_us)
    # what the hour holds before this very time
    earlier = spread.select(cashier, "_us", "_home", "_bucket", *[
        (F.coalesce(F.sum(k).over(before), F.lit(0)) - F.coalesce(F.sum(k).over(too_old), F.lit(0))).alias(f"{k}_hour")
        for k in figures]).where("_bucket = _home").drop("_bucket", "_home")
    tied = Window.partitionBy(cashier, "_us").orderBy(tx_id).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = kept.withColumn("_rows", F.count(F.lit(1)).over(tied))
    for i, src in enumerate(sums.values()):
        out = out.withColumns({f"_n{i}": F.count(src).over(tied),
                               f"_s{i}": F.coalesce(F.sum(src).over(tied), F.lit(0))})
    out = out.join(earlier, [cashier, "_us"])
    for i, name in enumerate(sums):
        out = out.withColumn(name, F.when(F.col(f"_n{i}") + F.col(f"_n{i}_hour") > 0,
                                          (F.col(f"_s{i}") + F.col(f"_s{i}_hour")).cast("double")))
    if count_name:
        out = out.withColumn(count_name, (F.col("_rows") + F.col("_rows_hour")).cast("long"))
    return out.select(*rows.columns, *sums, *([count_name] if count_name else []))


def rolling_hour_features(rows: DataFrame, **kwargs) -> DataFrame:
    """Trailing-hour voids, no-sales, transaction count and no-sale rate."""
    out = rolling_window_features(rows, **kwargs)
    return out.withColumn("rolling_no_sale_rate",
                          F.col("rolling_no_sale_count") / F.col("rolling_txn_count"))


def cashier_profile(rows: DataFrame, cashier: str = "cashier_id",
                    weight: str = "weight_variance") -> DataFrame:
    """Mean and sample deviation of the weight discrepancy per cashier (exact
    text).  A grouped aggregate with map-side partial aggregation, so a hot
    cashier is combined before the shuffle."""
    return (rows.where(F.col(cashier).isNotNull()).groupBy(cashier)
            .agg(F.avg(weight).alias("cashier_mean_weight_var"),
                 F.stddev_samp(weight).alias("cashier_std_weight_var")))


BROADCAST_PROFILE_ROWS = 2_000_000


def sized_profile(profile: DataFrame, max_rows: int = BROADCAST_PROFILE_ROWS) -> DataFrame:
    """The profile marked for broadcast when a count shows at most
    ``max_rows`` rows (one per cashier, a few dozen bytes each); larger
    profiles are joined with a shuffle (adaptive execution splits a hot
    cashier's partition)."""
    n = profile.count()
    return F.broadcast(profile) if n <= max_rows else profile


def with_profile(rows: DataFrame, profile: DataFrame, cashier: str = "cashier_id",
                 check_size: bool = True) -> DataFrame:
    """Left lookup of each row's cashier in the profile; every row is kept
    once.  The profile is counted first and broadcast when small, so the
    large side is never shuffled for the lookup; pass ``check_size=False``
    when the caller has already sized it."""
    if check_size:
        profile = sized_profile(profile)
    prof = profile.select(F.col(cashier).alias("_p_cashier"), "cashier_mean_weight_var",
                          "cashier_std_weight_var", F.lit(True).alias("_p_known"))
    joined = rows.join(prof, rows[cashier] == prof["_p_cashier"], "left")
    return joined.withColumn("known", F.coalesce(F.col("_p_known"), F.lit(False))).drop(
        "_p_cashier", "_p_known")


def with_weight_zscore(rows: DataFrame, profile: DataFrame, cashier: str = "cashier_id",
                       check_size: bool = True) -> DataFrame:
    """Add ``weight_variance_zscore`` against the cashier profile."""
    joined = with_profile(rows, profile, cashier, check_size)
    return joined.withColumn("weight_variance_zscore", fx.weight_zscore()).drop(
        "cashier_mean_weight_var", "cashier_std_weight_var")


def with_void_item_ratio(rows: DataFrame) -> DataFrame:
    return rows.withColumn("void_item_ratio", fx.void_item_ratio())


def feature_table(history: DataFrame, keep: tuple[str, ...] = (), profile_path: str | None = None,
                  **rolling_kwargs) -> tuple[DataFrame, DataFrame]:
    """The 14-column feature table and the cashier profile it was scored
    against, from raw history.  Rows without cashier or time are left out
    of both.  Further columns of ``history`` to ``keep`` follow the features.

    With ``profile_path`` the profile is stored there first and read back, so that
    ``history`` is read for it once and not for each use."""
    kept = history.where(F.col("cashier_id").isNotNull() & F.col("timestamp").isNotNull())
    profile = cashier_profile(kept)
    if profile_path:
        profile.write.mode("errorifexists").parquet(profile_path)
        profile = history.sparkSession.read.schema(profile.schema).parquet(profile_path)
    rolled = rolling_hour_features(kept, **rolling_kwargs)
    feats = with_weight_zscore(with_void_item_ratio(rolled), profile)
    return feats.select(*S.FEATURE_COLUMNS, *keep), profile


def model_inputs(features: DataFrame, label: str = "is_fraud") -> DataFrame:
    """The nine model inputs in training order as an array of doubles, for
    feature rows where none of them is null."""
    complete = features.where(reduce(and_, [F.col(c).isNotNull() for c in S.MODEL_INPUTS]))
    vec = F.array(*[F.col(c).cast("double") for c in S.MODEL_INPUTS])
    return complete.select("transaction_id", F.col(label).cast("int").alias("is_fraud"),
                           vec.alias("features"))


def void_hotspots(features: DataFrame) -> DataFrame:
    """Per cashier: the most voids within one hour and when it first
    happened, kept rows, largest absolute z-score and fraud rows, ordered by
    the peak (nulls last), then cashier."""
    peak = F.when(F.col("rolling_void_count").isNotNull(),
                  F.struct(F.col("rolling_void_count").alias("v"),
                           (-F.unix_micros("timestamp")).alias("neg_us")))
    agg = features.groupBy("cashier_id").agg(
        F.max(peak).alias("_peak"), F.count(F.lit(1)).alias("transactions"),
        F.max(F.abs("weight_variance_zscore")).alias("max_abs_zscore"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"))
    out = agg.select(
        "cashier_id", F.col("_peak.v").alias("max_hour_voids"),
        F.timestamp_micros(-F.col("_peak.neg_us")).alias("peak_time"),
        "transactions", "max_abs_zscore", "fraud_rows")
    return out.orderBy(F.col("max_hour_voids").desc_nulls_last(), F.col("cashier_id").asc())
