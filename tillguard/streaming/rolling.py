"""Trailing-hour features kept live per cashier as records stream in.

Each micro-batch adds its valid records to a table and recomputes, with the
batch operator, only the cashier hours that it touches: a record changes the
frames of its cashier's records within the hour after it.  Records are stored by
event hour, so a batch reads the hours it touches, however long the history.  The
changed rows are written again, and reading takes the latest version per record.  Nothing is
forgotten, so the result equals the batch features whatever order or lateness
the records arrive in, and no cashier's records gather in one Python worker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators.features import rolling_hour_features
from ..sources import live_feed as lf
from . import sinks
from .ingest import feed_stream

OUTPUT = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("cashier_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("rolling_void_count", T.DoubleType()),
    T.StructField("rolling_no_sale_count", T.DoubleType()),
    T.StructField("rolling_txn_count", T.LongType()),
    T.StructField("rolling_no_sale_rate", T.DoubleType()),
])
SINK_SCHEMA = T.StructType(OUTPUT.fields + [T.StructField("batch_id", T.LongType())])
RECORDS = ("feed_id long, transaction_id string, cashier_id string, timestamp timestamp, "
           "void_count double, no_sale_count double, hour long, batch_id long")


def _features(out_dir: str) -> sinks.BatchTable:
    return sinks.BatchTable(f"{out_dir}/rolling", SINK_SCHEMA, ["feed_id"], latest=True)


def rolling_writer(out_dir: str, window_seconds: int = S.ROLLING_WINDOW_SECONDS):
    """A foreachBatch function that stores a batch's records and writes the
    features of every record whose frame they enter."""
    def changed_features(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        records = f"{out_dir}/records"
        known = lf.valid_requests(batch).where(
            F.col("cashier_id").isNotNull() & F.col("timestamp").isNotNull())
        known.select("feed_id", "transaction_id", "cashier_id", "timestamp",
                     F.col("void_count").cast("double"), F.col("no_sale_count").cast("double"),
                     F.floor(F.unix_seconds("timestamp") / F.lit(window_seconds)).alias("hour"),
                     F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("hour", "batch_id").parquet(records)  # a replay replaces only its own files
        table = spark.read.schema(RECORDS).parquet(records).where(F.col("batch_id") <= batch_id)
        new = table.where(F.col("batch_id") == batch_id).select("cashier_id", "hour").distinct()
        first, last = new.agg(F.min("hour"), F.max("hour")).first()
        if first is None:  # no valid record
            return spark.createDataFrame([], OUTPUT)
        # frames of the touched hour and the next one change; they reach one hour back
        near = new.select("cashier_id", F.explode(F.array(*[
            F.struct((F.col("hour") + d).alias("hour"), F.lit(d >= 0).alias("changed"))
            for d in (-1, 0, 1)])).alias("x")).groupBy("cashier_id", "x.hour").agg(
                F.max("x.changed").alias("changed"))
        rows = table.where(F.col("hour").between(first - 1, last + 1)).join(near, ["cashier_id", "hour"])
        features = rolling_hour_features(rows.drop("batch_id"), window_seconds=window_seconds)
        return features.where("changed").select(*[F.col(f.name).cast(f.dataType) for f in OUTPUT.fields])

    def write(batch: DataFrame, batch_id: int) -> None:
        changed_features(batch, batch_id).write.mode("overwrite").parquet(f"{out_dir}/rolling/batch_id={batch_id}")
        _features(out_dir).merge(batch.sparkSession, batch_id)

    return write


def run_stream_rolling(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep live rolling features for the valid records under ``source``
    (checkpointed; a later call resumes) and return the current table."""
    query = (feed_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(rolling_writer(out_dir))
             .option("checkpointLocation", f"{out_dir}/_ckpt_rolling")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stream_rolling(spark, out_dir)


def read_stream_rolling(spark: SparkSession, out_dir: str) -> DataFrame:
    return _features(out_dir).read(spark).select(*OUTPUT.names)
