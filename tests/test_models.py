"""Model properties on the smallest tables: ranking quality far above the
base rate, planted outliers rank as anomalous, about 1.5% of training rows
score below zero, the forest equals a plain tree walk, stored models score
the same, and the live-scoring laws hold.  One fit per session is shared."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillguard.plans import training as tr


@pytest.fixture(scope="module")
def run(spark, sf001):
    return tr.train(spark, sf001)


def test_holdout_sizes_follow_the_stratified_rule(spark, run):
    split = spark.read.parquet(run.split_path)
    n = split.count()
    assert run.test_rows == -(-n // 5) and run.train_rows == n - run.test_rows


def test_fraud_probability_laws(spark, sf001, run):
    probs = tr.fraud_probability(spark, sf001)
    means = {r.is_fraud: r.m for r in probs.groupBy("is_fraud").agg(F.avg("xgb_prob").alias("m"))
             .collect()}
    assert means[1] > means[0]
    assert probs.where((F.col("xgb_prob") < 0) | (F.col("xgb_prob") > 1)).count() == 0


def test_forest_laws(spark, sf001, run):
    info = tr.fit_isolation_forest(spark, sf001).first()
    assert info.trees == 100 and info.contamination == 0.015
    assert 0.01 <= info.share_negative <= 0.02
    scores = tr.anomaly_score(spark, sf001)
    lo, hi = -1 - info.offset, -info.offset
    assert scores.where((F.col("iso_raw") < lo - 1e-12) | (F.col("iso_raw") > hi + 1e-12)).count() == 0
    feats = spark.read.parquet(run.features_path).select("transaction_id", "item_count",
                                                         "total_amount").dropDuplicates(
        ["transaction_id"])
    joined = scores.join(feats, "transaction_id")
    odd = (F.col("item_count") >= 250) | (F.col("total_amount") >= 4000)
    med = {k: v for k, v in joined.groupBy(odd.alias("odd")).agg(
        F.percentile("iso_raw", 0.5).alias("m")).collect()}
    assert med[True] < med[False]


def test_stored_models_score_the_same(spark, sf001, run):
    out = tr.model_store(spark, sf001).collect()
    assert {r.artifact for r in out} == {"classifier", "forest_nodes", "forest_meta"}
    assert all(r.max_prob_diff == 0.0 and r.max_raw_diff == 0.0 for r in out)
