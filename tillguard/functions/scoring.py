"""Column expressions for features, risks, scores and tiers.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  NaN inputs are read as NULL: a missing model
output must never land in a tier by accident."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, including NULL, pass through."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def clip(c, lo: float, hi: float) -> Column:
    """least(greatest(c, lo), hi) that keeps NULL as NULL (Spark's greatest
    and least skip NULL arguments, which would turn NULL into a bound)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def void_item_ratio(void_count="void_count", item_count="item_count") -> Column:
    """Voided items per basket item; an empty, negative or unknown basket
    gives 0.0 (the serving rule), a missing void count gives NULL."""
    items = col_of(item_count)
    return (F.when(items > 0, col_of(void_count).cast("double") / items.cast("double"))
            .otherwise(F.lit(0.0)))


def weight_zscore(weight="weight_variance", mean="cashier_mean_weight_var",
                  std="cashier_std_weight_var") -> Column:
    """(x - mean) / std against the cashier profile.  A deviation of 0 or
    NULL counts as 1; a cashier without a mean (unknown, or no readings)
    scores 0.0; a missing reading stays NULL."""
    x, m, sd = col_of(weight), col_of(mean), col_of(std)
    safe_sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(m.isNull(), F.lit(0.0))
            .otherwise((x - m) / safe_sd))


def anomaly_risk_clipped(raw="iso_raw", offset: float = S.ANOMALY_RISK_OFFSET) -> Column:
    """Serving anomaly risk: offset minus the raw forest score, clipped to
    [0, 1]; NaN or NULL raw gives NULL."""
    return clip(F.lit(offset) - nan_to_null(raw), 0.0, 1.0)


def anomaly_risk_minmax(raw, lo, hi) -> Column:
    """Batch anomaly risk: 1 - (raw - lo) / (hi - lo), so the most anomalous
    row of the batch is 1; a constant batch gives 0."""
    raw, lo, hi = nan_to_null(raw), col_of(lo), col_of(hi)
    return (F.when(raw.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise(F.lit(1.0) - (raw - lo) / (hi - lo)))


def blended(prob, risk, w_prob: float = S.CLASSIFIER_WEIGHT,
            w_risk: float = S.ANOMALY_WEIGHT) -> Column:
    """w_prob * probability + w_risk * anomaly risk; NULL if either is."""
    return F.lit(w_prob) * nan_to_null(prob) + F.lit(w_risk) * col_of(risk)


def risk_score(prob, risk, **weights) -> Column:
    """Unrounded 0-100 risk score, high is bad; tiers are taken from it."""
    return blended(prob, risk, **weights) * F.lit(100.0)


def integrity_score(prob, risk, **weights) -> Column:
    """0-100 integrity score, high is good: 100 * (1 - clip(blend, 0, 1))."""
    return F.lit(100.0) * (F.lit(1.0) - clip(blended(prob, risk, **weights), 0.0, 1.0))


def round_half_even(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves to even on the binary value,
    as rint(x * 10^d) / 10^d: 0.125 gives 0.12 and 49.996 gives 50.0."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def _tier(score, pick: int, medium_from: float, high_above: float) -> Column:
    s = col_of(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s < medium_from, F.lit(S.LOW_RISK[pick]))
            .when(s <= high_above, F.lit(S.MEDIUM_RISK[pick]))
            .otherwise(F.lit(S.HIGH_RISK[pick])))


def risk_level(score, medium_from: float = S.MEDIUM_FROM,
               high_above: float = S.HIGH_ABOVE) -> Column:
    """Tier label of an unrounded score; NULL score gives NULL."""
    return _tier(score, 0, medium_from, high_above)


def risk_action(score, medium_from: float = S.MEDIUM_FROM,
                high_above: float = S.HIGH_ABOVE) -> Column:
    """Action for an unrounded score; NULL score gives NULL."""
    return _tier(score, 1, medium_from, high_above)


def status_class(status="status") -> Column:
    """HTTP status class, e.g. 404 -> '4xx'."""
    return F.concat(F.substring(col_of(status).cast("string"), 1, 1), F.lit("xx"))
