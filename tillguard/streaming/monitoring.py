"""Monitoring as checkpointed streams over the score log and request log.

Sliding-window panels are built from *panes*: each micro-batch counts its
events into 5-second event-time panes and writes them to its own folder, and
reading sums the panes of all batches before it assembles the sliding windows,
exactly as the batch jobs do.  No state is held between batches, so an event
counts in its own pane however late it arrives, and a replayed batch replaces
its counts.

Running totals (tier counts, the score histogram) are global aggregates in
update mode with a few rows of state.  High-risk alerts are a stateless
filter appended to a message sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.scoring import status_class
from ..operators import decisions as dec
from ..operators import monitoring as mon
from ..session import stream_source
from . import sinks


def stream_table(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    folder, name = stream_source(spark, source)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _pane_start() -> F.Column:
    return F.unix_seconds(F.col("pane_window.start")).alias("pane")


# -- score log ------------------------------------------------------------

TIER_STATE = T.StructType([
    T.StructField("risk_level", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("decisions", T.LongType()), T.StructField("batch_id", T.LongType())])


def _tiers(out_dir: str) -> sinks.BatchTable:
    return sinks.BatchTable(f"{out_dir}/tiers", TIER_STATE, ["risk_level", "action"], latest=True)


def tier_counts_stream(scores: DataFrame) -> DataFrame:
    d = dec.with_decisions(scores).where(F.col("risk_level").isNotNull())
    return d.groupBy("risk_level", "action").agg(F.count(F.lit(1)).alias("decisions"))


def read_tier_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = _tiers(out_dir).read(spark)
    total = counts.agg(F.sum("decisions")).scalar()
    return counts.withColumn("share", F.col("decisions") / total)


HIST_COLS = [f"le_{b}" for b in S.SCORE_BOUNDS] + ["le_inf"]
HIST_STATE = T.StructType([T.StructField("k", T.IntegerType())]
                          + [T.StructField(c, T.LongType()) for c in HIST_COLS]
                          + [T.StructField("score_sum", T.DoubleType()),
                             T.StructField("batch_id", T.LongType())])


def _histogram(out_dir: str) -> sinks.BatchTable:
    return sinks.BatchTable(f"{out_dir}/histogram", HIST_STATE, ["k"], latest=True)


def histogram_stream(scores: DataFrame) -> DataFrame:
    d = dec.with_decisions(scores)
    s = F.col("s")
    return d.groupBy(F.lit(1).alias("k")).agg(
        *[F.count_if(s <= F.lit(float(b))).alias(f"le_{b}") for b in S.SCORE_BOUNDS],
        F.count(s).alias("le_inf"), F.coalesce(F.sum(s), F.lit(0.0)).alias("score_sum"))


def read_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    """Always twelve rows; an empty stream gives zero counts."""
    current = _histogram(out_dir).read(spark)
    base = spark.range(1).select(F.lit(1).alias("k"))
    row = base.join(current, "k", "left").select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in HIST_COLS],
        F.coalesce("score_sum", F.lit(0.0)).alias("score_sum"))
    labels = [(str(b), f"le_{b}") for b in S.SCORE_BOUNDS] + [("+Inf", "le_inf")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("le"), F.col(c).cast("long").alias("cumulative_count"))
        for name, c in labels]))
    return (row.select(stacked.alias("b"), F.col("le_inf").cast("long").alias("total_count"),
                       "score_sum")
            .select("b.le", "b.cumulative_count", "total_count", "score_sum"))


SCORE_PANE_STATE = T.StructType([T.StructField("pane", T.LongType())]
                                + [T.StructField(f"b_{i}", T.LongType())
                                   for i in range(len(dec.BUCKET_LABELS))]
                                + [T.StructField("batch_id", T.LongType())])


def _score_panes(out_dir: str) -> sinks.BatchTable:
    return sinks.BatchTable(f"{out_dir}/score_panes", SCORE_PANE_STATE, ["pane"])


def score_panes(scores: DataFrame) -> DataFrame:
    d = dec.with_decisions(scores).where(F.col("s").isNotNull())
    d = d.withColumn("bucket", dec.bucket_label("s"))
    return d.groupBy(F.window("scored_at", f"{mon.PANE_SECONDS} seconds").alias("pane_window")).agg(
        *[F.count_if(F.col("bucket") == F.lit(b)).alias(f"b_{i}")
          for i, b in enumerate(dec.BUCKET_LABELS)]).select(
        _pane_start(), *[f"b_{i}" for i in range(len(dec.BUCKET_LABELS))])


def read_heatmap(spark: SparkSession, out_dir: str) -> DataFrame:
    return mon.heatmap_from_panes(_score_panes(out_dir).read(spark))


ALERT_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("transaction_id", T.StringType()), T.StructField("cashier_id", T.StringType()),
    T.StructField("model_version", T.StringType()), T.StructField("risk_score", T.DoubleType())])


ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def alert_stream(scores: DataFrame) -> DataFrame:
    """High-risk decisions (unrounded score above 80) as alert records."""
    d = dec.with_decisions(scores).where(F.col("risk_level") == S.HIGH_RISK[0])
    return d.select(*[f.name for f in ALERT_SCHEMA.fields])


def run_alerts(spark: SparkSession, source: str, out_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append alerts as JSON messages to ``out_dir/alerts`` (the file sink
    commits each batch once, tracked by the checkpoint) and return them."""
    stream = stream_table(spark, source, S.SCORE_LOG, max_files_per_trigger)
    message = F.to_json(F.struct(*[f.name for f in ALERT_SCHEMA.fields]),
                        {"timestampFormat": ALERT_TIME_FORMAT})
    query = (alert_stream(stream).select(message.alias("value"))
             .writeStream.format("text").option("path", f"{out_dir}/alerts")
             .option("checkpointLocation", f"{out_dir}/_ckpt_alerts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_alerts(spark, out_dir)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    messages = spark.read.schema("value string").text(f"{out_dir}/alerts")
    parsed = messages.select(F.from_json("value", ALERT_SCHEMA,
                                         {"timestampFormat": ALERT_TIME_FORMAT}).alias("a"))
    return parsed.select("a.*")


def run_tier_counts(spark: SparkSession, source: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    scores = stream_table(spark, source, S.SCORE_LOG, max_files_per_trigger)
    sinks.run_available(tier_counts_stream(scores), _tiers(out_dir),
                        f"{out_dir}/_ckpt_tiers", "update")
    return read_tier_counts(spark, out_dir)


def run_histogram(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    scores = stream_table(spark, source, S.SCORE_LOG, max_files_per_trigger)
    sinks.run_available(histogram_stream(scores), _histogram(out_dir),
                        f"{out_dir}/_ckpt_histogram", "update")
    return read_histogram(spark, out_dir)


def run_heatmap(spark: SparkSession, source: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    scores = stream_table(spark, source, S.SCORE_LOG, max_files_per_trigger)
    sinks.run_available(scores, _score_panes(out_dir), f"{out_dir}/_ckpt_score_panes",
                        transform=score_panes)
    return read_heatmap(spark, out_dir)


# -- request log ----------------------------------------------------------

RATE_PANE_STATE = T.StructType([
    T.StructField("pane", T.LongType()), T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("status_class", T.StringType()),
    T.StructField("requests", T.LongType()), T.StructField("batch_id", T.LongType())])

LATENCY_PANE_STATE = T.StructType([
    T.StructField("pane", T.LongType()), T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("requests", T.LongType())]
    + [T.StructField(f"c{i}", T.LongType()) for i in range(len(S.DURATION_BOUNDS))]
    + [T.StructField("batch_id", T.LongType())])


def _rate_panes(out_dir: str) -> sinks.BatchTable:
    return sinks.BatchTable(f"{out_dir}/rate_panes", RATE_PANE_STATE, ["pane", "handler", "method", "status_class"])


def _latency_panes(out_dir: str) -> sinks.BatchTable:
    return sinks.BatchTable(f"{out_dir}/latency_panes", LATENCY_PANE_STATE, ["pane", "handler", "method"])


def request_panes(requests: DataFrame, keys, buckets: bool) -> DataFrame:
    r = requests.withColumn("status_class", status_class("status"))
    d = F.col("duration_s")
    aggs = [F.count(F.lit(1)).alias("requests")]
    if buckets:
        aggs += [F.count_if(d <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(S.DURATION_BOUNDS)]
    out = r.groupBy(F.window("timestamp", f"{mon.PANE_SECONDS} seconds").alias("pane_window"),
                    *keys).agg(*aggs)
    return out.select(_pane_start(), *keys, *[a for a in out.columns
                                              if a not in ("pane_window", *keys)])


def run_request_rate(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    requests = stream_table(spark, source, S.REQUEST_LOG, max_files_per_trigger)
    keys = ["handler", "method", "status_class"]
    sinks.run_available(requests, _rate_panes(out_dir), f"{out_dir}/_ckpt_rate_panes",
                        transform=lambda batch: request_panes(batch, keys, False))
    return read_request_rate(spark, out_dir)


def run_latency_p95(spark: SparkSession, source: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    requests = stream_table(spark, source, S.REQUEST_LOG, max_files_per_trigger)
    sinks.run_available(requests, _latency_panes(out_dir), f"{out_dir}/_ckpt_latency_panes",
                        transform=lambda batch: request_panes(batch, ["handler", "method"], True))
    return read_latency_p95(spark, out_dir)


def read_request_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    return mon.request_rate_from_panes(_rate_panes(out_dir).read(spark))


def read_latency_p95(spark: SparkSession, out_dir: str) -> DataFrame:
    return mon.latency_p95_from_panes(_latency_panes(out_dir).read(spark))
