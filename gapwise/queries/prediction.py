"""Prequential (test-then-train) classifiers, and metrics for generated or logged predictions."""

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from gapwise.functions.sql import derive
from gapwise.jobs.retraining import predict_daily, predict_samples_weekly
from gapwise.operators import metrics
from gapwise.operators.bayes import predict_naive_bayes
from gapwise.operators.history import SNAPSHOT_INTERVAL, take_snapshots
from gapwise.operators.records import (
    STREAM_KEYS,
    pack_features_sql,
    build_record_streams,
)
from gapwise.plans.cluster import create_scratch_folder
from gapwise.plans.streams import Streams, order_streams
from gapwise.sources.tables import FEATURES, INSTANCES, PREDICTION_LOG, SPARSE_RECORDS

METRICS_WINDOW_SIZE = 200
# Daily models train on the preceding week, to adapt to drift and keep training cost stable.
TRAINING_DAYS = 7

_MODEL_KEYS = (*STREAM_KEYS, "model_name")
_RECORD_COLUMNS = ("record_id", *STREAM_KEYS, "seq")


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged classifier's running accuracy and kappa at every prediction."""
    metrics_df = metrics.add_running_metrics(
        _load_prediction_log(spark, data_dir)
    ).frame
    return metrics_df.select(
        "prediction_id", *_MODEL_KEYS, "seq", "n_scored", "accuracy", "kappa"
    )


def windowed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of sliding-window metrics, which show drops that running metrics hide."""
    metric_streams = metrics.add_running_metrics(
        _load_prediction_log(spark, data_dir), METRICS_WINDOW_SIZE
    )
    return take_snapshots(metric_streams.frame).selectExpr(
        *_MODEL_KEYS, "step", "int(n_scored) AS n_scored", "accuracy", "kappa"
    )


def custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of two custom, class-balanced metrics: balanced accuracy and macro F1."""
    custom_metrics = {
        "balanced_accuracy": metrics.BALANCED_ACCURACY,
        "macro_f1": metrics.MACRO_F1,
    }
    metric_streams = metrics.add_running_metrics(
        _load_prediction_log(spark, data_dir), measures=custom_metrics
    )
    return take_snapshots(metric_streams.frame).select(
        *_MODEL_KEYS, "step", "n_scored", *custom_metrics
    )


def final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged classifiers within each stream by their kappa at the last snapshot."""
    predictions = _load_prediction_log(spark, data_dir).overall(
        last_step=f"max(seq - seq % {SNAPSHOT_INTERVAL})"
    )
    scores_df = metrics.compute_overall_metrics(
        predictions.frame.where("seq <= last_step"), [*_MODEL_KEYS, "last_step"]
    )
    rank_expr = "rank() OVER (PARTITION BY stream_id ORDER BY kappa DESC) AS place"
    return derive(scores_df, kappa="bround(kappa, 3)").selectExpr(
        *_MODEL_KEYS, "last_step", "accuracy", "kappa", rank_expr
    )


def prequential_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record with naive Bayes trained on the preceding records of its stream."""
    return _predict_records(spark, data_dir).frame.select(
        *_RECORD_COLUMNS, "label", "predicted"
    )


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running accuracy of naive Bayes without feature acquisition."""
    metric_streams = metrics.add_running_metrics(_predict_records(spark, data_dir))
    return metric_streams.frame.select(*_RECORD_COLUMNS, "n_scored", "accuracy")


def running_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running Cohen's kappa of naive Bayes without feature acquisition."""
    metric_streams = metrics.add_running_metrics(_predict_records(spark, data_dir))
    return metric_streams.frame.select(*_RECORD_COLUMNS, "n_scored", "kappa")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's records with a decision tree trained on the preceding days."""
    classifier = DecisionTreeClassifier(maxDepth=4, seed=1)
    records_df = INSTANCES.read(spark, data_dir)
    predictions_df = predict_daily(
        records_df, classifier, create_scratch_folder(spark), TRAINING_DAYS
    )
    return predictions_df.select("record_id", "event_day", "label", "predicted")


def custom_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scrap probability with a custom classifier (logistic regression), retrained daily."""
    records_df = derive(INSTANCES.read(spark, data_dir), label="label = 'scrap'")
    classifier = LogisticRegression(maxIter=10, regParam=0.01, tol=1e-3)
    predictions_df = predict_daily(
        records_df, classifier, create_scratch_folder(spark), TRAINING_DAYS
    )
    probability_expr = (
        "nvl2(chances, coalesce(try_element_at(chances, 'true'), 0D), NULL)"
    )
    return predictions_df.selectExpr(
        "record_id",
        "event_day",
        "boolean(label) AS is_scrap",
        f"{probability_expr} AS probability",
        f"{probability_expr} > 0.5 AS predicted",
    )


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each week's sparse samples with a random forest trained on the preceding weeks."""
    classifier = RandomForestClassifier(
        numTrees=10, maxDepth=8, featureSubsetStrategy="onethird", seed=1
    )
    samples_df = SPARSE_RECORDS.read(spark, data_dir)
    predictions_df = predict_samples_weekly(
        samples_df, classifier, create_scratch_folder(spark)
    )
    return predictions_df.select("sample_id", "week_start", "label", "predicted")


def _load_prediction_log(spark: SparkSession, data_dir: str) -> Streams:
    log_df = PREDICTION_LOG.read(spark, data_dir)
    return order_streams(log_df, _MODEL_KEYS, ["event_ts", "prediction_id"]).drop(
        "event_ts"
    )


def _predict_records(spark: SparkSession, data_dir: str) -> Streams:
    records = build_record_streams(INSTANCES.read(spark, data_dir), FEATURES)
    return predict_naive_bayes(
        records.select("record_id", *pack_features_sql(FEATURES))
    )
