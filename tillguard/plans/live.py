"""Jobs over the live feed: checkpointed ingestion into valid and
quarantine tables, the rejects list, and the profile lookup of live
records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as ft
from ..session import new_run_folder, table_path
from ..sources import live_feed as lf
from ..sources.tables import live_feed, transactions
from ..streaming import ingest


def ingest_live_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the live feed through validation into a valid-request table
    and a quarantine table (checkpointed; a re-run resumes), and return the
    valid requests."""
    out_dir = out_dir or new_run_folder(spark, "ingest_live_feed")
    ingest.run_ingest(spark, table_path(data_dir, "live_feed"), out_dir)
    return ingest.read_valid(spark, out_dir)


def live_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live record that fails validation, with payload and reason."""
    return lf.rejected_requests(live_feed(spark, data_dir))


def live_weight_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid live records scored against the history cashier profile;
    unknown cashiers get zero."""
    profile = ft.cashier_profile(transactions(spark, data_dir))
    requests = lf.valid_requests(live_feed(spark, data_dir))
    scored = ft.with_weight_zscore(requests, profile)
    return scored.select("feed_id", "cashier_id", "weight_variance", "known",
                         "weight_variance_zscore")


def live_feed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the feed delivered more than once, byte for byte: copies,
    first and last feed id and arrival, and the spread between them.  A
    grouped aggregate with partial aggregation, so no payload's copies are
    gathered row by row."""
    from pyspark.sql import functions as F
    feed = live_feed(spark, data_dir)
    groups = feed.groupBy("payload").agg(
        F.count(F.lit(1)).alias("copies"), F.min("feed_id").alias("first_feed_id"),
        F.max("feed_id").alias("last_feed_id"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    retried = groups.where(F.col("copies") > 1)
    spread = (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1e6)
    return retried.select("first_feed_id", "last_feed_id", "copies", "first_received_at",
                          "last_received_at", spread.alias("spread_s"),
                          F.get_json_object("payload", "$.transaction_id").alias("transaction_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), with DuckDB's own JSON functions.

_PARSE_CTE = """
WITH j AS (
  SELECT feed_id, received_at, payload,
         CASE WHEN json_valid(payload) THEN payload END AS pj
  FROM live_feed
), j2 AS (
  SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS is_obj FROM j
), k AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(pj, '$.transaction_id') END AS k_tid,
    CASE WHEN is_obj THEN json_type(pj, '$.cashier_id') END AS k_cid,
    CASE WHEN is_obj THEN json_type(pj, '$.item_count') END AS k_item,
    CASE WHEN is_obj THEN json_type(pj, '$.total_amount') END AS k_amt,
    CASE WHEN is_obj THEN json_type(pj, '$.void_count') END AS k_void,
    CASE WHEN is_obj THEN json_type(pj, '$.no_sale_count') END AS k_ns,
    CASE WHEN is_obj THEN json_type(pj, '$.weight_variance') END AS k_wv,
    CASE WHEN is_obj THEN json_type(pj, '$.rolling_void_count') END AS k_rv,
    CASE WHEN is_obj THEN json_type(pj, '$.rolling_no_sale_rate') END AS k_rr,
    CASE WHEN is_obj THEN json_type(pj, '$.is_fraud') END AS k_fr
  FROM j2
), n AS (
  SELECT *,
    {num_item} AS n_item, {num_amt} AS n_amt, {num_void} AS n_void, {num_ns} AS n_ns,
    {num_wv} AS n_wv, {num_rv} AS n_rv, {num_rr} AS n_rr, {num_fr} AS n_fr
  FROM k
), r AS (
  SELECT *,
    CASE
      WHEN NOT is_obj OR is_obj IS NULL THEN 'malformed JSON'
      {checks}
    END AS reason
  FROM n
)
"""


def _num(key: str, kind: str) -> str:
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(pj, '$.{key}') AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' THEN TRY_CAST(json_extract_string(pj, '$.{key}') AS DOUBLE) END")


def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


def _required(key: str, kind: str, ok: str, why: str) -> str:
    return (f"WHEN {kind} IS NULL THEN '{key}: missing' "
            f"WHEN {kind} = 'NULL' THEN '{key}: null' "
            f"WHEN NOT coalesce({ok}, false) THEN '{key}: {why}'")


_CHECKS = "\n      ".join([
    _required("transaction_id", "k_tid", "k_tid = 'VARCHAR'", "must be a JSON string"),
    _required("cashier_id", "k_cid", "k_cid = 'VARCHAR'", "must be a JSON string"),
    _required("item_count", "k_item", f"{_finite('n_item')} AND n_item = floor(n_item)",
              "must be a whole number"),
    _required("total_amount", "k_amt", _finite("n_amt"), "must be a number"),
    _required("void_count", "k_void", f"{_finite('n_void')} AND n_void = floor(n_void)",
              "must be a whole number"),
    _required("no_sale_count", "k_ns", f"{_finite('n_ns')} AND n_ns = floor(n_ns)",
              "must be a whole number"),
    _required("weight_variance", "k_wv", _finite("n_wv"), "must be a number"),
    "WHEN k_rv IS NOT NULL AND k_rv <> 'NULL' AND NOT coalesce(" + _finite("n_rv")
    + ", false) THEN 'rolling_void_count: must be a number'",
    "WHEN k_rr IS NOT NULL AND k_rr <> 'NULL' AND NOT coalesce(" + _finite("n_rr")
    + ", false) THEN 'rolling_no_sale_rate: must be a number'",
])

PARSE_CTE = _PARSE_CTE.format(
    num_item=_num("item_count", "k_item"), num_amt=_num("total_amount", "k_amt"),
    num_void=_num("void_count", "k_void"), num_ns=_num("no_sale_count", "k_ns"),
    num_wv=_num("weight_variance", "k_wv"), num_rv=_num("rolling_void_count", "k_rv"),
    num_rr=_num("rolling_no_sale_rate", "k_rr"), num_fr=_num("is_fraud", "k_fr"),
    checks=_CHECKS)

_VALID = """
, valid AS (
  SELECT feed_id, received_at,
         json_extract_string(pj, '$.transaction_id') AS transaction_id,
         json_extract_string(pj, '$.cashier_id') AS cashier_id,
         timezone('UTC', try_strptime(json_extract_string(pj, '$.timestamp'),
                                      '%Y-%m-%d %H:%M:%S')) AS "timestamp",
         CAST(n_item AS BIGINT) AS item_count, n_amt AS total_amount,
         CAST(n_void AS BIGINT) AS void_count, CAST(n_ns AS BIGINT) AS no_sale_count,
         n_wv AS weight_variance,
         CASE WHEN k_rv IS NULL OR k_rv = 'NULL' THEN 0e0 ELSE n_rv END AS rolling_void_count,
         CASE WHEN k_rr IS NULL OR k_rr = 'NULL' THEN 0e0 ELSE n_rr END AS rolling_no_sale_rate,
         CASE WHEN isfinite(n_fr) AND n_fr = floor(n_fr) THEN CAST(n_fr AS INTEGER) END AS is_fraud
  FROM r WHERE reason IS NULL
)
"""

INGEST_LIVE_FEED_SQL = PARSE_CTE + _VALID + "SELECT * FROM valid"

LIVE_FEED_REJECTS_SQL = PARSE_CTE + """
SELECT feed_id, received_at, payload, reason FROM r WHERE reason IS NOT NULL
"""

LIVE_WEIGHT_ZSCORE_SQL = PARSE_CTE + _VALID + """
, prof AS (
  SELECT cashier_id, avg(weight_variance) AS m, stddev_samp(weight_variance) AS sd
  FROM pos_transactions WHERE cashier_id IS NOT NULL GROUP BY cashier_id
)
SELECT v.feed_id, v.cashier_id, v.weight_variance, p.cashier_id IS NOT NULL AS known,
       CASE WHEN v.weight_variance IS NULL THEN NULL WHEN p.m IS NULL THEN 0e0
            ELSE (v.weight_variance - p.m) / (CASE WHEN p.sd IS NULL OR p.sd = 0 THEN 1e0 ELSE p.sd END)
       END AS weight_variance_zscore
FROM valid v LEFT JOIN prof p ON v.cashier_id = p.cashier_id
"""

LIVE_FEED_RETRIES_SQL = """
SELECT min(feed_id) AS first_feed_id, max(feed_id) AS last_feed_id, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_s,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.transaction_id') END
         AS transaction_id
FROM live_feed GROUP BY payload HAVING count(*) > 1
"""
