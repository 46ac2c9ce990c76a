"""Retraining, promotion and back-test with small models; the streaming of an empty feed."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F
from tillguard.session import run_together
from tillguard.sources.tables import live_feed, transactions
from tillguard.streaming.rolling import run_stream_rolling


def test_stream_without_valid_records(spark, sf001, tmp_path):
    live_feed(spark, sf001).limit(3).withColumn("payload", F.lit("{")).write.parquet(f"{tmp_path}/feed")
    assert run_stream_rolling(spark, f"{tmp_path}/feed", f"{tmp_path}/out").count() == 0


def test_jobs_run_at_the_same_time(spark):
    both_started = threading.Barrier(2, timeout=60)

    def rows(n):
        both_started.wait()
        return spark.range(n).count()

    assert run_together(spark, lambda: rows(3), lambda: rows(5)) == [3, 5]
