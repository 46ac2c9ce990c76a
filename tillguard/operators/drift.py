"""How far two samples of the same figures lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import with_running_sums

#: Values are compared after rounding to this many decimals.
DECIMALS = 6


def distribution_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compare two tables of (``feature``, ``value``) feature by feature: values and
    mean of either side, and the greatest difference between the shares of values
    up to any number (the two-sample Kolmogorov-Smirnov distance).

    Rows are counted per distinct value first; one running total over the merged
    values of both sides then gives all shares, so no feature is sorted in a single
    task.  Null values don't count.  A side without values has a null mean and the
    drift is null."""
    sides = history.select("feature", "value", F.lit(0).alias("side")).unionByName(
        live.select("feature", "value", F.lit(1).alias("side"))).where("value is not null")
    one = lambda side: F.count_if(F.col("side") == side)
    total = lambda side: F.sum(F.when(F.col("side") == side, F.col("value")))
    # adding 0.0 makes one value of both zeros
    values = sides.groupBy("feature", (F.round("value", DECIMALS) + F.lit(0.0)).alias("at")).agg(
        one(0).alias("h"), one(1).alias("l"), total(0).alias("h_sum"), total(1).alias("l_sum"))
    run = with_running_sums(values, ["at"], {"h_to": F.col("h"), "l_to": F.col("l")}, ["feature"])
    sums = run.groupBy("feature").agg(
        F.sum("h").alias("history_rows"), F.sum("l").alias("live_rows"),
        (F.sum("h_sum") / F.nullif(F.sum("h"), F.lit(0))).alias("history_mean"), (F.sum("l_sum") / F.nullif(F.sum("l"), F.lit(0))).alias("live_mean"))
    gap = F.abs(F.col("h_to") / F.col("history_rows") - F.col("l_to") / F.col("live_rows"))
    both = (F.col("history_rows") > 0) & (F.col("live_rows") > 0)
    apart = run.join(F.broadcast(sums.where(both).select("feature", "history_rows", "live_rows")), "feature").groupBy(
        "feature").agg(F.max(gap).alias("drift"))  # one row per feature
    return sums.join(apart, "feature", "left").select(
        "feature", "history_rows", "live_rows", "history_mean", "live_mean", "drift")
