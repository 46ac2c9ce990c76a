"""Declared schemas, column lists and scoring constants.

All readers apply these schemas instead of inferring them, so a changed
export fails loudly rather than silently changing types."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("cashier_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("item_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("void_count", T.LongType()),
    T.StructField("no_sale_count", T.LongType()),
    T.StructField("weight_variance", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

LIVE_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("cashier_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("xgb_prob", T.DoubleType()),
    T.StructField("iso_raw", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("duration_s", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "pos_transactions": TRANSACTIONS,
    "live_feed": LIVE_FEED,
    "score_log": SCORE_LOG,
    "request_log": REQUEST_LOG,
}

# The feature table: transaction columns, then the derived features.
FEATURE_COLUMNS = [
    "transaction_id", "cashier_id", "timestamp", "is_fraud", "item_count",
    "total_amount", "void_count", "no_sale_count", "weight_variance",
    "rolling_void_count", "rolling_no_sale_count", "rolling_no_sale_rate",
    "void_item_ratio", "weight_variance_zscore",
]

# Model inputs in training order; scoring must use the same order.
MODEL_INPUTS = [
    "item_count", "total_amount", "void_count", "no_sale_count",
    "weight_variance", "rolling_void_count", "rolling_no_sale_rate",
    "void_item_ratio", "weight_variance_zscore",
]

# Fields a scoring request must carry, and the optional rolling inputs that
# default to 0.0 when a request leaves them out.
REQUIRED_STRING_FIELDS = ["transaction_id", "cashier_id"]
REQUIRED_WHOLE_FIELDS = ["item_count", "void_count", "no_sale_count"]
REQUIRED_NUMBER_FIELDS = ["total_amount", "weight_variance"]
REQUEST_FIELD_ORDER = [
    "transaction_id", "cashier_id", "item_count", "total_amount",
    "void_count", "no_sale_count", "weight_variance",
]
OPTIONAL_NUMBER_FIELDS = ["rolling_void_count", "rolling_no_sale_rate"]

# Risk blending: weight of the classifier probability and of the anomaly
# risk in the 0-100 score, and the serving offset of the anomaly risk.
CLASSIFIER_WEIGHT = 0.7
ANOMALY_WEIGHT = 0.3
ANOMALY_RISK_OFFSET = 0.5

# Tier limits on the unrounded score: below 50 low, 50 to 80 medium, above
# 80 high; each tier's label and the action the service takes.
MEDIUM_FROM = 50.0
HIGH_ABOVE = 80.0
LOW_RISK = ("Low Risk", "Log only")
MEDIUM_RISK = ("Medium Risk", "Flag for Dashboard")
HIGH_RISK = ("High Risk", "Trigger Alert")

# Risk-score histogram upper bounds (cumulative buckets plus +Inf).
SCORE_BOUNDS = [0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100]

# Request-duration histogram upper bounds in seconds (plus +Inf).
DURATION_BOUNDS = [0.1, 0.5, 1.0]

# Trailing window of the rolling features.
ROLLING_WINDOW_SECONDS = 3600

# Training defaults: boosted trees and isolation forest.
GBT_ROUNDS = 100
GBT_MAX_DEPTH = 6
GBT_LEARNING_RATE = 0.1
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_CONTAMINATION = 0.015
SEED = 42
TEST_FRACTION = 0.2
HISTORY_FRACTION = 0.8
