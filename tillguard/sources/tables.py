"""Readers for the four input tables, each with its declared schema.

``data_dir`` is any folder (local or object store URI) holding one Parquet
file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS
from ..session import ensure_utc, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; a missing path raises."""
    ensure_utc(spark)
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_transactions")


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_feed")


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


ROWS_PER_TASK = 250_000


def spread(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Round-robin repartition a batch DataFrame that has fewer partitions than the
    cluster has cores (an unsplittable input file is read by one task) or than its
    rows ask for, so CPU-heavy steps such as JSON parsing run in parallel and a task's
    share stays the same as the input grows.  Inputs already spread, and streams, are
    returned unchanged."""
    if df.isStreaming:
        return df
    target = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
