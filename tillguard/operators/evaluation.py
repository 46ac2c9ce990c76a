"""Classifier evaluation on Spark: classification report, precision-recall
curve and average precision (a step sum, not the trapezoid that MLlib's
``areaUnderPR`` computes).

Rows are first reduced to one row per distinct probability (and group);
running totals over those rows use the distributed running-sum helper, so
neither the rows nor one group's thresholds ever sit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import with_running_sums


def classification_report(scored: DataFrame, label: str = "is_fraud", prob: str = "xgb_prob",
                          threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support at ``prob > threshold``,
    plus accuracy, macro and weighted averages; 0/0 counts as 0.  Class rows
    appear for classes present in labels or predictions."""
    y = F.col(label)
    p = (F.col(prob) > F.lit(threshold)).cast("int")
    rows = scored.where(y.isNotNull() & F.col(prob).isNotNull())
    c = rows.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    def f1(pr, rc):
        return F.when((pr + rc) == 0, F.lit(0.0)).otherwise(2 * pr * rc / (pr + rc))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    c = c.withColumns({
        "n": tp + fp + fn + tn,
        "p1": ratio(tp, tp + fp), "r1": ratio(tp, tp + fn), "s1": tp + fn,
        "p0": ratio(tn, tn + fn), "r0": ratio(tn, tn + fp), "s0": tn + fp,
        "has1": (tp + fp + fn) > 0, "has0": (tn + fn + fp) > 0})
    c = c.withColumns({"f1_1": f1(F.col("p1"), F.col("r1")), "f1_0": f1(F.col("p0"), F.col("r0"))})
    classes = F.col("has0").cast("int") + F.col("has1").cast("int")

    def mean_of(a0, a1):
        total = F.when(F.col("has0"), a0).otherwise(0.0) + F.when(F.col("has1"), a1).otherwise(0.0)
        return F.when(classes > 0, total / classes)

    def weighted(a0, a1):
        return F.when(F.col("n") > 0, (a0 * F.col("s0") + a1 * F.col("s1")) / F.col("n"))

    entries = [
        F.when(F.col("has0"), F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"),
                                       F.col("r0").alias("recall"), F.col("f1_0").alias("f1_score"),
                                       F.col("s0").alias("support"))),
        F.when(F.col("has1"), F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"),
                                       F.col("r1").alias("recall"), F.col("f1_1").alias("f1_score"),
                                       F.col("s1").alias("support"))),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.when(F.col("n") > 0, (tp + tn) / F.col("n")).otherwise(0.0).alias("f1_score"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), mean_of(F.col("p0"), F.col("p1")).alias("precision"),
                 mean_of(F.col("r0"), F.col("r1")).alias("recall"),
                 mean_of(F.col("f1_0"), F.col("f1_1")).alias("f1_score"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted(F.col("p0"), F.col("p1")).alias("precision"),
                 weighted(F.col("r0"), F.col("r1")).alias("recall"),
                 weighted(F.col("f1_0"), F.col("f1_1")).alias("f1_score"), F.col("n").alias("support")),
    ]
    out = c.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return out.select("e.label", "e.precision", "e.recall", "e.f1_score",
                      F.col("e.support").cast("long").alias("support"))


def pr_curve(scored: DataFrame, label: str = "is_fraud", prob: str = "xgb_prob",
             group: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct probability used as threshold
    (``prob >= t``), per group.  Columns: group, threshold, tp, fp,
    precision, recall, positives, pos_at (positives exactly at t)."""
    group = list(group)
    rows = scored.where(F.col(label).isNotNull() & F.col(prob).isNotNull())
    per_t = rows.groupBy(*group, F.col(prob).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos_at"),
        F.count_if(F.col(label) != 1).alias("neg_at"))
    positives = rows.groupBy(*group).agg(F.count_if(F.col(label) == 1).alias("positives"))
    run = with_running_sums(per_t, [F.col("threshold").desc()],
                            {"tp": F.col("pos_at"), "fp": F.col("neg_at")}, group)
    if group:
        run = run.join(positives, on=group, how="inner")
    else:
        run = run.withColumn("positives", positives.select("positives").scalar())
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("positives") > 0, F.col("tp") / F.col("positives"))
    return run.select(*group, "threshold", F.col("tp").cast("long").alias("tp"),
                      F.col("fp").cast("long").alias("fp"), precision.alias("precision"),
                      recall.alias("recall"), "positives", "pos_at")


def average_precision(scored: DataFrame, label: str = "is_fraud", prob: str = "xgb_prob",
                      group: Sequence[str] = ()) -> DataFrame:
    """Step-sum average precision, sum over thresholds of (R_i - R_(i-1)) *
    P_i, per group, with positives and rows evaluated.  NULL without
    positives.  Since R_i - R_(i-1) = positives at t_i / P, the sum is taken
    directly over the per-threshold rows of the curve."""
    group = list(group)
    curve = pr_curve(scored, label, prob, group)
    ap = curve.groupBy(*group).agg(
        (F.sum(F.col("pos_at") * F.col("precision")) / F.first("positives")).alias("ap"),
        F.first("positives").alias("positives"),
        F.max(F.col("tp") + F.col("fp")).alias("rows"))
    return ap.select(*group, F.when(F.col("positives") > 0, F.col("ap")).alias("average_precision"),
                     F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                     F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
