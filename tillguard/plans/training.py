"""Training and evaluation: features, stratified holdout, boosted
classifier, isolation forest, holdout integrity, model store and run log.

A fit is the expensive step, so a fitted run is kept per Spark application
and input folder: every job that needs the models (probabilities, anomaly
scores, live scoring, back-tests) reuses it.  Everything a run produces is
written under its own run folder, both models go to the model store under
the run's version, and a run index records which input and settings each
run was trained on: a later session with the same workspace reloads a
matching run from the store instead of fitting again."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import scoring as fx
from ..models import classifier as clf
from ..models import forest as iso
from ..models import store
from ..operators import evaluation as ev
from ..operators import features as ft
from ..operators import holdout as ho
from ..operators import sampling as smp
from ..session import new_run_folder, run_together, workspace
from ..sources.tables import transactions

MODEL_NAME = "pos_fraud"


@dataclass
class TrainingRun:
    run_id: str
    run_dir: str
    classifier: GBTClassificationModel
    forest: iso.Forest
    holdout_path: str
    model_root: str
    train_rows: int
    test_rows: int
    train_negatives: int
    train_positives: int
    positive_weight: float
    profile_path: str = ""
    features_path: str = ""
    split_path: str = ""
    metrics: dict = field(default_factory=dict)
    params: clf.ClassifierParams = field(default_factory=clf.ClassifierParams)

    @property
    def version(self) -> str:
        return self.run_id


#: Runs of this application by input, then by settings; the last one is the latest.
_RUNS: dict[tuple[str, str], dict[str, TrainingRun]] = {}

INDEX_SCHEMA = ("fingerprint string, run_id string, run_dir string, model_root string, "
                "profile_path string, features_path string, split_path string, "
                "holdout_path string, train_rows long, test_rows long, train_negatives long, "
                "train_positives long, positive_weight double, metrics map<string,double>")


def _input_digest(spark: SparkSession, data_dir: str) -> str:
    """Identifies the training input by the path, size and modification time of
    each row's file, summed over all rows on the executors; rewritten data
    differ."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    rows, total = transactions(spark, data_dir).select(file.alias("file")).agg(
        F.count(F.lit(1)), F.sum(F.col("file").cast("decimal(20,0)"))).first()
    return f"{rows}|{total}"


def _settings(params: clf.ClassifierParams, forest_params: iso.ForestParams) -> str:
    """Every parameter of both models."""
    return (f"{params.rounds}|{params.max_depth}|{params.learning_rate}|"
            f"{params.seed}|{forest_params.trees}|{forest_params.sample_size}|"
            f"{forest_params.contamination}|{forest_params.seed}")


def _load_indexed(spark: SparkSession, fingerprint: str, params: clf.ClassifierParams):
    """A stored run trained on the same input with the same settings, loaded
    from the model store; None when there is none."""
    index = f"{workspace(spark)}/training_index"
    try:
        rows = (spark.read.schema(INDEX_SCHEMA).parquet(index)
                .where(F.col("fingerprint") == fingerprint).orderBy("run_id").limit(1).collect())
    except AnalysisException as error:  # no run was ever indexed
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    if not rows:
        return None
    r = rows[0]
    classifier, forest = store.load_models(spark, r.model_root, MODEL_NAME, r.run_id)
    return TrainingRun(run_id=r.run_id, run_dir=r.run_dir, classifier=classifier, forest=forest,
                       profile_path=r.profile_path, features_path=r.features_path,
                       split_path=r.split_path, holdout_path=r.holdout_path,
                       model_root=r.model_root, train_rows=r.train_rows, test_rows=r.test_rows,
                       train_negatives=r.train_negatives, train_positives=r.train_positives,
                       positive_weight=r.positive_weight, metrics=dict(r.metrics), params=params)


def _index_run(spark: SparkSession, fingerprint: str, run: TrainingRun) -> None:
    row = (fingerprint, run.run_id, run.run_dir, run.model_root, run.profile_path,
           run.features_path, run.split_path, run.holdout_path, run.train_rows, run.test_rows,
           run.train_negatives, run.train_positives, run.positive_weight,
           {k: (None if v is None else float(v)) for k, v in run.metrics.items()})
    spark.createDataFrame([row], INDEX_SCHEMA).write.mode("errorifexists").parquet(
        f"{workspace(spark)}/training_index/run={run.run_id}")


def train(spark: SparkSession, data_dir: str, refit: bool = False,
          params: clf.ClassifierParams | None = None,
          forest_params: iso.ForestParams | None = None) -> TrainingRun:
    """Fit both models on the history under ``data_dir`` and evaluate them on the
    stratified holdout.  A run on the same data with the same settings is used
    again unless ``refit``; without settings, this application's latest run on
    the data is."""
    digest = _input_digest(spark, data_dir)
    runs = _RUNS.setdefault((spark.sparkContext.applicationId, digest), {})
    if runs and params is None and forest_params is None and not refit:
        return list(runs.values())[-1]
    params = params or clf.ClassifierParams()
    forest_params = forest_params or iso.ForestParams()
    settings = _settings(params, forest_params)
    if settings in runs and not refit:
        return runs[settings]
    fingerprint = f"{digest}|{settings}"
    if not refit:
        stored_run = _load_indexed(spark, fingerprint, params)
        if stored_run is not None:
            runs[settings] = stored_run
            return stored_run
    run = train_on(spark, transactions(spark, data_dir), params, forest_params)
    _index_run(spark, fingerprint, run)
    runs.pop(settings, None)
    runs[settings] = run
    return run


def train_on(spark: SparkSession, history: DataFrame, params: clf.ClassifierParams | None = None,
             forest_params: iso.ForestParams | None = None) -> TrainingRun:
    """Make features and a profile from ``history`` alone, fit both models on
    four fifths of the complete rows and evaluate them on the rest."""
    params = params or clf.ClassifierParams()
    run_dir = new_run_folder(spark, "training")
    features_path, profile_path = f"{run_dir}/features", f"{run_dir}/profile"
    feats, _ = ft.feature_table(history, profile_path=profile_path)
    feats.write.mode("errorifexists").parquet(features_path)

    inputs = ft.model_inputs(spark.read.parquet(features_path))
    split = smp.stratified_split(inputs, seed=params.seed)
    split_path = f"{run_dir}/split"
    split.write.mode("errorifexists").parquet(split_path)
    stored = spark.read.parquet(split_path)
    return fit_and_evaluate(spark, stored.where(F.col("split") == "train"), stored.where(F.col("split") == "test"),
                            run_dir, params, forest_params, features_path=features_path,
                            profile_path=profile_path, split_path=split_path)


@dataclass
class FittedModels:
    classifier: GBTClassificationModel
    forest: iso.Forest
    params: clf.ClassifierParams
    negatives: int
    positives: int
    positive_weight: float


def fit_models(spark: SparkSession, train_rows: DataFrame, params: clf.ClassifierParams | None = None,
               forest_params: iso.ForestParams | None = None) -> FittedModels:
    """Fit both models on ``train_rows`` (model inputs) at the same time."""
    params, forest_params = params or clf.ClassifierParams(), forest_params or iso.ForestParams()
    train_rows = train_rows.persist()
    neg, pos, weight = clf.class_weights(train_rows)
    classifier, forest = run_together(
        spark, lambda: clf.fit_classifier(train_rows, params, positive_weight=weight),
        lambda: iso.fit_forest(train_rows, forest_params))
    train_rows.unpersist()
    return FittedModels(classifier, forest, params, neg, pos, weight)


def fit_and_evaluate(spark: SparkSession, train_rows: DataFrame, test_rows: DataFrame, run_dir: str,
                     params: clf.ClassifierParams | None = None, forest_params: iso.ForestParams | None = None,
                     **paths: str) -> TrainingRun:
    """Fit both models on ``train_rows`` and evaluate them on ``test_rows``."""
    return evaluate(spark, fit_models(spark, train_rows, params, forest_params), test_rows, run_dir, **paths)


def evaluate(spark: SparkSession, fitted: FittedModels, test_rows: DataFrame, run_dir: str, **paths: str) -> TrainingRun:
    """Save fitted models under a new version, score ``test_rows`` and append settings,
    row counts and metrics to the run log.  ``paths`` name the stored tables that the
    rows come from."""
    run_id = uuid.uuid4().hex[:12]
    classifier, forest, params, weight = fitted.classifier, fitted.forest, fitted.params, fitted.positive_weight
    neg, pos = fitted.negatives, fitted.positives
    n_train = neg + pos

    model_root = f"{workspace(spark)}/models"
    store.save_models(spark, classifier, forest, model_root, MODEL_NAME, run_id)

    scored = iso.anomaly_score(forest, clf.fraud_probability(classifier, test_rows))
    holdout = ho.with_minmax_risk(scored, "iso_raw", "iso_risk")
    holdout = holdout.select(
        "transaction_id", F.col("is_fraud").alias("is_fraud_true"), "xgb_prob",
        F.col("iso_raw").alias("iso_scores_raw"), "iso_risk",
        fx.integrity_score("xgb_prob", F.col("iso_risk")).alias("integrity_score"),
        *[F.col("features")[i].alias(c) for i, c in enumerate(S.MODEL_INPUTS)])
    holdout_path = f"{run_dir}/scored_holdout_{run_id}"
    holdout.write.mode("errorifexists").parquet(holdout_path)
    written = spark.read.parquet(holdout_path)
    ap = ev.average_precision(written, label="is_fraud_true", prob="xgb_prob").first()
    means = ho.mean_integrity(written).first()
    n_test = written.count()
    metrics = {"average_precision_score": ap and ap.average_precision,
               "mean_integrity_score_fraud": means.mean_integrity_score_fraud,
               "mean_integrity_score_legit": means.mean_integrity_score_legit}
    run_params = {"xgb_estimators": params.rounds, "xgb_max_depth": params.max_depth,
                  "xgb_learning_rate": params.learning_rate,
                  "iso_contamination": forest.params.contamination,
                  "class_imbalance_ratio": weight}
    store.append_run(spark, f"{workspace(spark)}/run_log", run_id, MODEL_NAME, run_id,
                     run_params, metrics | {"train_rows": n_train, "test_rows": n_test})
    return TrainingRun(run_id=run_id, run_dir=run_dir, classifier=classifier, forest=forest,
                       holdout_path=holdout_path, model_root=model_root,
                       train_rows=n_train, test_rows=n_test, train_negatives=neg,
                       train_positives=pos, positive_weight=weight, metrics=metrics, params=params, **paths)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate on the holdout, store the models and log the run; one
    row with the run's parameters and metrics."""
    run = train(spark, data_dir)
    m = run.metrics
    fp = run.forest.params
    row = (run.params.rounds, run.params.max_depth, run.params.learning_rate, fp.contamination,
           run.positive_weight, run.train_rows, run.test_rows, m["average_precision_score"],
           m["mean_integrity_score_fraud"], m["mean_integrity_score_legit"])
    return spark.createDataFrame([row], "xgb_estimators int, xgb_max_depth int, "
                                        "xgb_learning_rate double, iso_contamination double, "
                                        "class_imbalance_ratio double, train_rows long, "
                                        "test_rows long, average_precision_score double, "
                                        "mean_integrity_score_fraud double, "
                                        "mean_integrity_score_legit double")


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier's settings, training size and holdout AP."""
    run = train(spark, data_dir)
    row = (run.params.rounds, run.params.max_depth, run.params.learning_rate,
           run.positive_weight, run.train_rows, run.metrics["average_precision_score"])
    return spark.createDataFrame([row], "rounds int, max_depth int, learning_rate double, "
                                        "positive_weight double, train_rows long, "
                                        "test_average_precision double")


def _model_inputs(spark: SparkSession, run: TrainingRun) -> DataFrame:
    return ft.model_inputs(spark.read.parquet(run.features_path))


def fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every complete history feature row."""
    run = train(spark, data_dir)
    scored = clf.fraud_probability(run.classifier, _model_inputs(spark, run))
    return scored.select("transaction_id", "is_fraud", "xgb_prob")


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's settings, offset and share of negative training scores."""
    run = train(spark, data_dir)
    f = run.forest
    share = f.share_negative
    if share is None:  # a forest stored without it
        train_rows = spark.read.parquet(run.split_path).where(F.col("split") == "train")
        share = iso.anomaly_score(f, train_rows).agg(
            F.avg((F.col("iso_raw") < 0).cast("double"))).first()[0]
    row = (f.params.trees, f.sample_size, f.max_depth, f.params.contamination, f.offset,
           run.train_rows, share)
    return spark.createDataFrame([row], "trees int, sample_size long, max_depth int, "
                                        "contamination double, offset double, train_rows long, "
                                        "share_negative double")


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw isolation-forest score of every complete history feature row."""
    run = train(spark, data_dir)
    return iso.anomaly_score(run.forest, _model_inputs(spark, run)).select("transaction_id", "iso_raw")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both models under a name and version, reload them, and check
    the reloaded models score the holdout exactly as the fitted ones: both score
    each row in the same pass."""
    run = train(spark, data_dir)
    classifier, forest = store.load_models(spark, run.model_root, MODEL_NAME, run.version)
    holdout = spark.read.parquet(run.split_path).where(F.col("split") == "test")
    fresh = iso.anomaly_score(run.forest, clf.fraud_probability(run.classifier, holdout, out="p1"), out="r1")
    both = iso.anomaly_score(forest, clf.fraud_probability(classifier, fresh, out="p2"), out="r2")
    diff = both.agg(
        F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_prob_diff"),
        F.max(F.abs(F.col("r1") - F.col("r2"))).alias("max_raw_diff")).first()
    arts = store.stored_artifacts(spark, run.model_root, MODEL_NAME, run.version)
    return arts.withColumns({"max_prob_diff": F.lit(diff.max_prob_diff).cast("double"),
                             "max_raw_diff": F.lit(diff.max_raw_diff).cast("double")})
