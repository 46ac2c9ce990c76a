"""Integrity scoring of labelled (holdout) rows and the reviews built on it.

Integrity is the classifier probability blended with the *batch* anomaly
risk -- the raw forest score rescaled over the scored batch -- turned
around so that 100 is clean and 0 is certain fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import scoring as fx
from .ranking import exact_quantiles


def with_minmax_risk(df: DataFrame, raw: str = "iso_raw", out: str = "iso_risk") -> DataFrame:
    """Rescale raw forest scores over the whole batch: the lowest raw score
    gets risk 1, the highest 0.  The batch bounds come from one aggregate
    evaluated once as a scalar subquery, not from a join."""
    clean = df.withColumn(raw, fx.nan_to_null(raw))
    bounds = clean.select(F.struct(F.min(raw).alias("lo"), F.max(raw).alias("hi"))).scalar()
    with_bounds = clean.withColumn("_bounds", bounds)
    risk = fx.anomaly_risk_minmax(raw, F.col("_bounds.lo"), F.col("_bounds.hi"))
    return with_bounds.withColumn(out, risk).drop("_bounds")


def scored_holdout(score_log: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Labelled scoring events with probability, raw and batch-rescaled
    anomaly risk, and integrity score (bounds taken over the holdout)."""
    holdout = score_log.where(F.col(label).isNotNull())
    scored = with_minmax_risk(holdout)
    integrity = fx.integrity_score("xgb_prob", F.col("iso_risk"))
    return scored.select(
        "score_id", "transaction_id", F.col(label).alias("is_fraud_true"),
        fx.nan_to_null("xgb_prob").alias("xgb_prob"),
        F.col("iso_raw").alias("iso_scores_raw"), "iso_risk",
        integrity.alias("integrity_score"), "model_version")


def integrity_describe(holdout: DataFrame) -> DataFrame:
    """Per label: count, mean, sample deviation, min, exact quartiles
    (linear interpolation) and max of the non-null integrity scores."""
    rows = holdout.where(F.col("integrity_score").isNotNull())
    stats = rows.groupBy("is_fraud_true").agg(
        F.count(F.lit(1)).alias("count"), F.avg("integrity_score").alias("mean"),
        F.stddev_samp("integrity_score").alias("std"),
        F.min("integrity_score").alias("min"), F.max("integrity_score").alias("max"))
    quart = exact_quantiles(rows, "integrity_score", [0.25, 0.5, 0.75], ["is_fraud_true"])
    wide = quart.groupBy("is_fraud_true").agg(*[
        F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return stats.join(wide, on="is_fraud_true", how="left").select(
        "is_fraud_true", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def mean_integrity(holdout: DataFrame) -> DataFrame:
    """Mean integrity of fraud rows and of legitimate rows (the run metrics)."""
    i, y = F.col("integrity_score"), F.col("is_fraud_true")
    return holdout.agg(F.avg(F.when(y == 1, i)).alias("mean_integrity_score_fraud"),
                       F.avg(F.when(y == 0, i)).alias("mean_integrity_score_legit"))


def low_integrity(holdout: DataFrame, below: float = 50.0) -> DataFrame:
    """Holdout rows whose integrity score is below ``below``."""
    return holdout.where(F.col("integrity_score") < F.lit(below)).select(
        "score_id", "transaction_id", "xgb_prob", "iso_risk", "integrity_score", "is_fraud_true")


def unlabelled_anomalies(holdout: DataFrame, above: float = 0.8) -> DataFrame:
    """Rows labelled legitimate whose batch anomaly risk is above ``above``,
    each carrying how many such rows there are."""
    rows = holdout.where((F.col("is_fraud_true") == 0) & (F.col("iso_risk") > F.lit(above)))
    found = rows.agg(F.count(F.lit(1))).scalar()
    return rows.select("score_id", "transaction_id", "xgb_prob", "iso_risk",
                       "integrity_score", found.alias("found"))


def review_examples(holdout: DataFrame, per_set: int = 5) -> DataFrame:
    """The worst low-integrity rows and the most anomalous unlabelled rows,
    ``per_set`` of each (a top-k per set: each task keeps only its best k)."""
    cols = ["score_id", "transaction_id", "xgb_prob", "iso_risk", "integrity_score"]
    low = (low_integrity(holdout).orderBy(F.col("integrity_score").asc(), F.col("score_id").asc())
           .limit(per_set).select(F.lit("low_integrity").alias("example_set"),
                                  F.col("integrity_score").alias("_k1"), *cols))
    odd = (unlabelled_anomalies(holdout).orderBy(F.col("iso_risk").desc(), F.col("score_id").asc())
           .limit(per_set).select(F.lit("unlabelled_anomaly").alias("example_set"),
                                  (-F.col("iso_risk")).alias("_k1"), *cols))
    both = low.unionByName(odd)
    # at most 2 * per_set rows reach this window
    w = Window.partitionBy("example_set").orderBy("_k1", "score_id")
    return both.select("example_set", F.row_number().over(w).cast("int").alias("rank"), *cols)


def integrity_quantiles_approx(holdout: DataFrame, quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate integrity percentiles per model version and label with
    bounded memory per group; each value is one of the group's scores."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    rows = holdout.where(F.col("integrity_score").isNotNull())
    agg = rows.groupBy("model_version", "is_fraud_true").agg(
        F.percentile_approx("integrity_score", qs, accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"))
    return (agg.select("model_version", "is_fraud_true", "n",
                       F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))).alias("qv"))
            .select("model_version", "is_fraud_true", "qv.q", "qv.value", "n"))
