"""Monitoring aggregates over decisions and the request log: request
metrics, sliding-window rates, histogram-estimated latency quantiles and
score heatmaps.

Sliding windows (for example 5 minutes refreshed every 5 seconds) are built
from panes: rows are first aggregated into slide-sized panes (partial
aggregation, one row per pane and series), and only those pane rows are
copied into the windows that cover them.  Copying raw rows into every
window (60 copies per row for a 5-minute window) is avoided."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.scoring import status_class
from .decisions import BUCKET_LABELS, bucket_label

PANE_SECONDS = 5


def pane_of(ts: str, pane_seconds: int = PANE_SECONDS) -> Column:
    """Epoch second at which the row's pane starts (panes are aligned to the
    epoch, so they nest in windows whose starts are multiples of the slide)."""
    micros = F.unix_micros(F.col(ts))
    step = pane_seconds * 1_000_000
    return (F.floor(micros / F.lit(step)) * F.lit(pane_seconds)).cast("long")


def expand_panes(panes: DataFrame, window_seconds: int,
                 slide_seconds: int = PANE_SECONDS, pane: str = "pane") -> DataFrame:
    """Copy each pane row into every window [start, start + window) with
    start a multiple of the slide that covers it; adds ``window_start`` in
    epoch seconds."""
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    starts = F.sequence(F.col(pane) - F.lit(window_seconds - slide_seconds),
                        F.col(pane), F.lit(slide_seconds).cast("long"))
    return panes.withColumn("window_start", F.explode(starts))


def window_bounds(window_seconds: int) -> list[Column]:
    start = F.timestamp_seconds(F.col("window_start"))
    end = F.timestamp_seconds(F.col("window_start") + F.lit(window_seconds))
    return [start.alias("window_start"), end.alias("window_end")]


def with_series(requests: DataFrame) -> DataFrame:
    return requests.withColumn("status_class", status_class("status"))


def request_metrics(requests: DataFrame) -> DataFrame:
    """Per (handler, method, status class): requests, duration sum and the
    cumulative duration histogram at 0.1, 0.5 and 1 s."""
    d = F.col("duration_s")
    return with_series(requests).groupBy("handler", "method", "status_class").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(d).alias("duration_sum"),
        F.count_if(d <= F.lit(0.1)).alias("le_0_1"),
        F.count_if(d <= F.lit(0.5)).alias("le_0_5"),
        F.count_if(d <= F.lit(1.0)).alias("le_1"))


def request_panes(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requests and cumulative duration-bucket counts per pane and series."""
    d = F.col("duration_s")
    return (requests.withColumn("pane", pane_of("timestamp"))
            .groupBy("pane", *keys).agg(
                F.count(F.lit(1)).alias("requests"),
                *[F.count_if(d <= F.lit(b)).alias(f"c{i}")
                  for i, b in enumerate(S.DURATION_BOUNDS)]))


def request_rate_from_panes(panes: DataFrame, window_seconds: int = 60,
                            slide_seconds: int = PANE_SECONDS) -> DataFrame:
    keys = ["handler", "method", "status_class"]
    windows = (expand_panes(panes, window_seconds, slide_seconds)
               .groupBy("window_start", *keys)
               .agg(F.sum("requests").alias("requests")))
    return windows.select(*window_bounds(window_seconds), *keys,
                          F.col("requests").cast("long").alias("requests"),
                          (F.col("requests") / F.lit(float(window_seconds))).alias("rps"))


def request_rate(requests: DataFrame, window_seconds: int = 60,
                 slide_seconds: int = PANE_SECONDS) -> DataFrame:
    """Requests per second per series over sliding windows; a request counts
    in every window of its own timestamp, however late it was shipped."""
    panes = request_panes(with_series(requests), ["handler", "method", "status_class"])
    return request_rate_from_panes(panes, window_seconds, slide_seconds)


def histogram_quantile(q: float, total: Column, cumulative: Sequence[Column],
                       bounds: Sequence[float]) -> Column:
    """Quantile estimated from cumulative bucket counts, interpolating
    linearly inside the first bucket whose count reaches q * total; the first
    bucket starts at 0, and a rank in the +Inf bucket gives the highest
    finite bound.  NULL when there are no observations."""
    rank = F.lit(q) * total
    expr = None
    lower, below = 0.0, F.lit(0)
    for bound, count in zip(bounds, cumulative):
        value = F.lit(lower) + F.lit(bound - lower) * (rank - below) / (count - below)
        expr = F.when(count >= rank, value) if expr is None else expr.when(count >= rank, value)
        lower, below = bound, count
    expr = expr.otherwise(F.lit(float(bounds[-1])))
    return F.when(total > 0, expr)


def latency_p95_from_panes(panes: DataFrame, window_seconds: int = 300,
                           slide_seconds: int = PANE_SECONDS, q: float = 0.95) -> DataFrame:
    keys = ["handler", "method"]
    n_b = len(S.DURATION_BOUNDS)
    windows = (expand_panes(panes, window_seconds, slide_seconds)
               .groupBy("window_start", *keys)
               .agg(F.sum("requests").alias("requests"),
                    *[F.sum(f"c{i}").alias(f"c{i}") for i in range(n_b)]))
    p = histogram_quantile(q, F.col("requests"), [F.col(f"c{i}") for i in range(n_b)],
                           S.DURATION_BOUNDS)
    return windows.select(*window_bounds(window_seconds), *keys,
                          F.col("requests").cast("long").alias("requests"), p.alias("p95_s"))


def latency_p95(requests: DataFrame, window_seconds: int = 300,
                slide_seconds: int = PANE_SECONDS, q: float = 0.95) -> DataFrame:
    """Histogram-estimated quantile of request duration per (handler,
    method) over sliding windows, as a latency gauge computes it."""
    panes = request_panes(requests, ["handler", "method"])
    return latency_p95_from_panes(panes, window_seconds, slide_seconds, q)


def latency_status(requests: DataFrame, as_of, handler: str = "/v1/predict",
                   method: str = "POST", lookback_seconds: int = 900,
                   window_seconds: int = 300, threshold: float = 0.1) -> DataFrame:
    """Latest P95 of one series whose window ends in (as_of - lookback,
    as_of], and whether it breaches ``threshold``.  Only requests that can
    fall in those windows are read, so the filter reaches the scan."""
    spark = requests.sparkSession
    as_of = F.lit(as_of).cast("timestamp")  # null for an empty log
    lo = as_of - F.expr(f"INTERVAL {lookback_seconds + window_seconds} SECONDS")
    recent = requests.where((F.col("handler") == handler) & (F.col("method") == method)
                            & (F.col("timestamp") > lo) & (F.col("timestamp") <= as_of))
    windows = latency_p95(recent, window_seconds)
    end_lo = as_of - F.expr(f"INTERVAL {lookback_seconds} SECONDS")
    latest = (windows.where((F.col("window_end") > end_lo) & (F.col("window_end") <= as_of))
              .orderBy(F.col("window_end").desc()).limit(1)
              .select("window_end", "p95_s"))
    base = spark.range(1).select(F.lit(1).alias("_k"), as_of.alias("as_of"))
    latest = latest.withColumn("_k", F.lit(1))
    status = F.when(F.col("p95_s").isNull(), F.lit(None).cast("string")) \
        .when(F.col("p95_s") >= F.lit(threshold), F.lit("breach")).otherwise(F.lit("ok"))
    return (base.join(latest, on="_k", how="left")
            .select("as_of", "window_end", "p95_s", status.alias("status")))


def latency_percentiles_approx(requests: DataFrame, quantiles=(0.5, 0.95, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate hourly duration percentiles per (handler, method), with
    bounded memory per group (rank error at most 1/accuracy of the group)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = (requests.withColumn("hour", F.date_trunc("hour", "timestamp"))
           .groupBy("hour", "handler", "method")
           .agg(F.percentile_approx("duration_s", qs, accuracy).alias("vals"),
                F.count(F.lit(1)).alias("n")))
    return agg.select("hour", "handler", "method",
                      F.posexplode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value")))
                      .alias("i", "qv"), "n") \
        .select("hour", "handler", "method", "qv.q", "qv.value", "n")


def request_outcomes(requests: DataFrame, handler: str = "/v1/predict",
                     method: str = "POST") -> DataFrame:
    """Total, successful (200) and failed prediction requests."""
    r = requests.where((F.col("handler") == handler) & (F.col("method") == method))
    return r.agg(F.count(F.lit(1)).alias("total_requests"),
                 F.count_if(F.col("status") == 200).alias("success"),
                 F.count_if(F.col("status") != 200).alias("errors"))


def score_panes(scores: DataFrame, ts: str = "scored_at", score: str = "s") -> DataFrame:
    """Per 5-second pane, the count of unrounded scores in each bucket."""
    labelled = (scores.where(F.col(score).isNotNull())
                .withColumn("pane", pane_of(ts)).withColumn("bucket", bucket_label(score)))
    return labelled.groupBy("pane").agg(*[
        F.count_if(F.col("bucket") == F.lit(b)).alias(f"b_{i}")
        for i, b in enumerate(BUCKET_LABELS)])


def heatmap_from_panes(panes: DataFrame, window_seconds: int = 300,
                       slide_seconds: int = PANE_SECONDS) -> DataFrame:
    n = len(BUCKET_LABELS)
    windows = (expand_panes(panes, window_seconds, slide_seconds)
               .groupBy("window_start")
               .agg(*[F.sum(f"b_{i}").alias(f"b_{i}") for i in range(n)]))
    cells = F.explode(F.array(*[
        F.struct(F.lit(b).alias("le"), (F.col(f"b_{i}") / F.lit(float(window_seconds))).alias("rate"))
        for i, b in enumerate(BUCKET_LABELS)]))
    return (windows.select(*window_bounds(window_seconds), cells.alias("c"))
            .select("window_start", "window_end", "c.le", "c.rate"))


def score_heatmap(scores: DataFrame, ts: str = "scored_at", score: str = "s",
                  window_seconds: int = 300, slide_seconds: int = PANE_SECONDS) -> DataFrame:
    """Per-second rate of scores in each non-cumulative bucket over sliding
    windows: twelve cells per window that holds a score, zeros included."""
    return heatmap_from_panes(score_panes(scores, ts, score), window_seconds, slide_seconds)
