"""Till shifts: runs of a cashier's transactions without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHIFT_GAP_SECONDS = 30 * 60


def cashier_shifts(requests: DataFrame, decisions: DataFrame,
                   gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """One row per cashier and shift with its transactions, voids, no-sales
    and high-risk scorings.  A pause of more than ``gap_seconds`` ends a shift.

    Of records that share a transaction id the first to arrive counts, and a
    scoring counts once however often it was logged.  Rows are totalled per
    cashier and second before shifts are cut, so a shared login's window holds
    at most one row per second of the period, however busy the login is."""
    first = (requests.where(F.col("timestamp").isNotNull()).groupBy("transaction_id")
             .agg(F.min(F.struct("feed_id", "cashier_id", "timestamp", "void_count", "no_sale_count")).alias("r"))
             .select("transaction_id", "r.*"))
    high = (decisions.where(F.col("risk_level") == "High Risk").select("transaction_id", "score_id").distinct()
            .groupBy("transaction_id").agg(F.count("*").alias("high_risk")))
    seconds = first.join(high, "transaction_id", "left").groupBy("cashier_id", "timestamp").agg(
        F.count("*").alias("transactions"), F.sum("void_count").alias("voids"),
        F.sum("no_sale_count").alias("no_sales"), F.coalesce(F.sum("high_risk"), F.lit(0)).alias("high_risk"))
    in_time = Window.partitionBy("cashier_id").orderBy("timestamp")
    pause = F.unix_micros("timestamp") - F.lag(F.unix_micros("timestamp")).over(in_time)
    begins = F.when(pause > gap_seconds * 1_000_000, 1).otherwise(0)
    shift = F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (seconds.withColumn("begins", begins).withColumn("shift", shift).groupBy("cashier_id", "shift")
            .agg(F.min("timestamp").alias("shift_start"), F.max("timestamp").alias("shift_end"),
                 *[F.sum(c).alias(c) for c in ("transactions", "voids", "no_sales", "high_risk")])
            .drop("shift"))
