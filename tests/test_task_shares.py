"""A task's share of a feed stays the same however large the feed is."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillguard.sources.tables import spread


def test_more_rows_get_more_tasks(spark):
    feed = spark.range(0, 4000, 1, 5).withColumnRenamed("id", "feed_id")
    parts = spread(feed, rows_per_task=100)
    assert parts.rdd.getNumPartitions() == 40
    assert max(parts.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 150
    assert parts.agg(F.sum("feed_id")).first()[0] == sum(range(4000))
    assert spread(feed, rows_per_task=1000).rdd.getNumPartitions() == 5
