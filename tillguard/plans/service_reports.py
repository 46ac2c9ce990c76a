"""Reports over the scoring service's request log: request metrics,
throughput, histogram-estimated latency, latency status, approximate
percentiles and the replay's request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring as mon
from ..sources.tables import request_log


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, duration sum and duration histogram per series."""
    return mon.request_metrics(request_log(spark, data_dir))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second per series over 1-minute windows every 5 s."""
    return mon.request_rate(request_log(spark, data_dir))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram-estimated P95 per (handler, method), 5-minute windows."""
    return mon.latency_p95(request_log(spark, data_dir))


def latency_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest prediction P95 in the last 15 minutes against the 0.1 s target.
    ``as_of`` defaults to the latest request time in the log."""
    requests = request_log(spark, data_dir)
    if as_of is None:
        # one scalar; it becomes a literal so the time filter reaches the scan
        as_of = requests.agg(F.max("timestamp")).first()[0]
    return mon.latency_status(requests, as_of)


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly median, P95 and P99 per (handler, method)."""
    return mon.latency_percentiles_approx(request_log(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, successful and failed POST /v1/predict requests."""
    return mon.request_outcomes(request_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

REQUEST_METRICS_SQL = """
SELECT handler, method, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
       count(*) AS requests, sum(duration_s) AS duration_sum,
       count_if(duration_s <= 1e-1) AS le_0_1, count_if(duration_s <= 5e-1) AS le_0_5,
       count_if(duration_s <= 1e0) AS le_1
FROM request_log GROUP BY ALL
"""

REQUEST_RATE_SQL = """
WITH r AS (
  SELECT handler, method, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
         CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) * 5 AS pane
  FROM request_log
), w AS (SELECT pane - 5 * k AS ws, handler, method, status_class FROM r, range(0, 12) t(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       handler, method, status_class, count(*) AS requests, count(*) / 6e1 AS rps
FROM w GROUP BY ALL
"""

_LATENCY_WINDOWS = """
WITH r AS (
  SELECT handler, method, duration_s,
         CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) * 5 AS pane
  FROM request_log {where}
), w AS (
  SELECT pane - 5 * k AS ws, handler, method, duration_s FROM r, range(0, 60) t(k)
), c AS (
  SELECT ws, handler, method, count(*) AS n, count_if(duration_s <= 1e-1) AS c1,
         count_if(duration_s <= 5e-1) AS c2, count_if(duration_s <= 1e0) AS c3
  FROM w GROUP BY ALL
), p AS (
  SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, handler, method,
         n AS requests,
         CASE WHEN c1 >= 95e-2 * n THEN 1e-1 * (95e-2 * n) / c1
              WHEN c2 >= 95e-2 * n THEN 1e-1 + 4e-1 * (95e-2 * n - c1) / (c2 - c1)
              WHEN c3 >= 95e-2 * n THEN 5e-1 + 5e-1 * (95e-2 * n - c2) / (c3 - c2)
              ELSE 1e0 END AS p95_s
  FROM c
)
"""

LATENCY_P95_SQL = _LATENCY_WINDOWS.format(where="") + """
SELECT window_start, window_end, handler, method, requests, p95_s FROM p
"""

LATENCY_STATUS_SQL = _LATENCY_WINDOWS.format(
    where="WHERE handler = '/v1/predict' AND method = 'POST'") + """
, a AS (SELECT max("timestamp") AS as_of FROM request_log),
latest AS (
  SELECT window_end, p95_s FROM p, a
  WHERE window_end > as_of - INTERVAL 15 MINUTE AND window_end <= as_of
  ORDER BY window_end DESC LIMIT 1
)
SELECT as_of, window_end, p95_s,
       CASE WHEN p95_s IS NULL THEN NULL WHEN p95_s >= 1e-1 THEN 'breach' ELSE 'ok' END AS status
FROM a LEFT JOIN latest ON TRUE
"""

REQUEST_OUTCOMES_SQL = """
SELECT count(*) AS total_requests, count_if(status = 200) AS success,
       count_if(status <> 200) AS errors
FROM request_log WHERE handler = '/v1/predict' AND method = 'POST'
"""
