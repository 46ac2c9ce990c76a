"""From model outputs to served decisions, and the summaries built on them.

The input is any table with a classifier probability and a raw forest
score per scoring event (the score log, or freshly scored records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import scoring as fx


def with_decisions(df: DataFrame, prob: str = "xgb_prob", raw: str = "iso_raw") -> DataFrame:
    """Add the serving anomaly risk, the unrounded score ``s``, the rounded
    ``risk_score`` and the tier columns.  Tiers come from the unrounded
    score, so 49.996 prints as 50.0 yet stays Low Risk."""
    risk = fx.anomaly_risk_clipped(raw)
    s = fx.risk_score(prob, F.col("iso_risk"))
    return (df.withColumn("iso_risk", risk)
            .withColumn("s", s)
            .withColumn("risk_score", fx.round_half_even("s", 2))
            .withColumn("risk_level", fx.risk_level("s"))
            .withColumn("action", fx.risk_action("s")))


def decision_records(score_log: DataFrame) -> DataFrame:
    """One decision per scoring event, repeats included."""
    d = with_decisions(score_log)
    return d.select("score_id", "transaction_id", "cashier_id", "scored_at",
                    "risk_score", "risk_level", "action")


def decision_messages(score_log: DataFrame) -> DataFrame:
    """Each scored decision as the JSON response message (id, rounded score,
    level, action); events without a score are left out."""
    d = with_decisions(score_log).where(F.col("s").isNotNull())
    message = F.to_json(F.struct("transaction_id", "risk_score", "risk_level", "action"))
    return d.select("score_id", message.alias("message"))


def tier_counts(decisions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Decisions per (level, action), optionally per extra keys, with each
    tier's share of all non-null-tier decisions of its key."""
    by = list(by or [])
    counts = (decisions.where(F.col("risk_level").isNotNull())
              .groupBy(*by, "risk_level", "action")
              .agg(F.count(F.lit(1)).alias("decisions")))
    # the counts table has at most 3 rows per key, so this window is small
    total = F.sum("decisions").over(Window.partitionBy(*by)) if by else \
        F.sum("decisions").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("decisions") / total)


def cashier_risk_summary(score_log: DataFrame) -> DataFrame:
    """Per cashier: scorings per tier, unscored events, mean unrounded score
    and share of high-risk scorings, worst cashiers first."""
    d = with_decisions(score_log)
    lvl = F.col("risk_level")
    out = d.groupBy("cashier_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(lvl == S.LOW_RISK[0]).alias("low"),
        F.count_if(lvl == S.MEDIUM_RISK[0]).alias("medium"),
        F.count_if(lvl == S.HIGH_RISK[0]).alias("high"),
        F.count_if(lvl.isNull()).alias("unscored"),
        F.avg("s").alias("mean_risk"))
    out = out.withColumn("high_share", F.col("high") / F.col("scored"))
    return out.orderBy(F.col("high").desc(), F.col("cashier_id").asc())


def score_histogram(scores: DataFrame, score: str = "s") -> DataFrame:
    """Cumulative histogram of unrounded scores: one row per bound
    (0, 10, ..., 100, +Inf), always twelve rows, each with total count and
    sum.  One pass with partial aggregation; the unpivot is on one row."""
    s = F.col(score)
    aggs = [F.count_if(s <= F.lit(float(b))).alias(f"le_{b}") for b in S.SCORE_BOUNDS]
    aggs += [F.count(s).alias("le_inf"), F.coalesce(F.sum(s), F.lit(0.0)).alias("score_sum")]
    one = scores.agg(*aggs)
    labels = [(str(b), f"le_{b}") for b in S.SCORE_BOUNDS] + [("+Inf", "le_inf")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("le"), F.col(c).cast("long").alias("cumulative_count"))
        for name, c in labels]))
    return (one.select(stacked.alias("b"), F.col("le_inf").alias("total_count"), "score_sum")
            .select("b.le", "b.cumulative_count", "total_count", "score_sum"))


def bucket_label(score: str = "s"):
    """Non-cumulative bucket named by its upper bound: '0' holds s <= 0,
    '10' holds 0 < s <= 10, ..., '+Inf' holds s > 100."""
    s = F.col(score)
    expr = F.when(s <= F.lit(0.0), F.lit("0"))
    for b in S.SCORE_BOUNDS[1:]:
        expr = expr.when(s <= F.lit(float(b)), F.lit(str(b)))
    return expr.otherwise(F.lit("+Inf"))


BUCKET_LABELS = [str(b) for b in S.SCORE_BOUNDS] + ["+Inf"]
