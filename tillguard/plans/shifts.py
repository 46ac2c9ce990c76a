"""Shift reports: what happened at a till between two long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.decisions import decision_records
from ..operators.shifts import cashier_shifts
from ..sources.live_feed import valid_requests
from ..sources.tables import live_feed, score_log
from .live import INGEST_LIVE_FEED_SQL
from .score_reports import DECISION_RECORDS_SQL


def cashier_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and high-risk scorings per cashier and till shift."""
    return cashier_shifts(valid_requests(live_feed(spark, data_dir)),
                          decision_records(score_log(spark, data_dir)))


# Reference SQL (DuckDB).

CASHIER_SHIFT_SUMMARY_SQL = f"""
WITH t AS (
  SELECT * FROM ({INGEST_LIVE_FEED_SQL}) WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed_id) = 1
), b AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY cashier_id ORDER BY "timestamp")
                      > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins
  FROM t
), s AS (
  SELECT *, sum(begins) OVER (PARTITION BY cashier_id ORDER BY "timestamp") AS shift FROM b
), h AS (
  SELECT transaction_id, count(DISTINCT score_id) AS n FROM ({DECISION_RECORDS_SQL})
  WHERE risk_level = 'High Risk' GROUP BY transaction_id
)
SELECT cashier_id, min("timestamp") AS shift_start, max("timestamp") AS shift_end, count(*) AS transactions,
       sum(void_count) AS voids, sum(no_sale_count) AS no_sales, coalesce(sum(h.n), 0) AS high_risk
FROM s LEFT JOIN h USING (transaction_id)
GROUP BY cashier_id, shift
"""
