"""Reports over stored hold-out results (``model_scores``), each of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import FLAGGED_LABEL, PREDICTING_MODELS, SCORING_MODELS
from ..operators import classification as C
from ..operators import curves as CV
from ..operators import reports as RP
from ..session import run_dir
from ..sources import sinks
from ..sources import tables as T

GROUPS = ["run_id", "model"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_model_scores(spark, T.table_path(data_dir, "model_scores"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).where(F.col("score").isNotNull())


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).where(F.col("prediction").isNotNull())


def threshold_curve(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 at every distinct score, per scoring model and run, stored in their own table."""
    path = f"{(output_dir or run_dir(spark, 'curves')).rstrip('/')}/curves"
    sinks.write_curves(CV.threshold_curve(_scored(spark, data_dir), GROUPS), path)
    return sinks.read_curves(spark, path)


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC and PR areas per scoring model and run."""
    return CV.score_metrics(_scored(spark, data_dir), GROUPS)


def flagged_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score areas with the flagged class positive and scores negated."""
    return CV.score_metrics(_scored(spark, data_dir), GROUPS, positive_label=FLAGGED_LABEL, negate=True)


def binned_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas from at most 1,000 quantile bins per group."""
    return CV.binned_score_metrics(_scored(spark, data_dir), GROUPS)


def threshold_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictest score cut keeping recall at or above 0.9, per model and run."""
    return CV.threshold_at_recall(CV.threshold_curve(_scored(spark, data_dir), GROUPS), GROUPS)


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per predicting model and run."""
    return C.prediction_metrics(_predicted(spark, data_dir), GROUPS)


def flagged_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction metrics with the flagged class positive."""
    return C.prediction_metrics(_predicted(spark, data_dir), GROUPS, positive_label=FLAGGED_LABEL)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix counts per predicting model and run."""
    return C.confusion_counts(_predicted(spark, data_dir), GROUPS)


def svm_threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored SVM margins cut at 0.8 into hard predictions."""
    svm = _scored(spark, data_dir).where(F.col("model") == "svm")
    return C.threshold_predictions(svm, 0.8).select("run_id", "example_id", "label", "score", "prediction")


def metric_rows(scores: DataFrame) -> DataFrame:
    """The report rows (run_id, model, metric, value) of stored results."""
    scored = scores.where(F.col("score").isNotNull() & F.col("model").isin(*SCORING_MODELS))
    predicted = scores.where(F.col("prediction").isNotNull() & F.col("model").isin(*PREDICTING_MODELS))
    return RP.score_report(CV.score_metrics(scored, GROUPS), GROUPS).unionByName(
        RP.prediction_report(C.prediction_metrics(predicted, GROUPS), GROUPS))


def metric_report_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reports written per model and run (curves in their own table), read back."""
    scores = _scores(spark, data_dir)
    path = (output_dir or run_dir(spark, "reports")).rstrip("/")
    sinks.write_metric_reports(metric_rows(scores), f"{path}/reports")
    sinks.write_curves(CV.threshold_curve(scores.where(F.col("score").isNotNull()), GROUPS), f"{path}/curves")
    return sinks.read_metric_reports(spark, f"{path}/reports")


def run_over_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's metrics compared between consecutive runs."""
    return RP.run_over_run(metric_rows(_scores(spark, data_dir)))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often tree, forest and Bayes agree, and are right, on the same rows."""
    return RP.model_agreement(_scores(spark, data_dir))


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the best scoring model by ROC area and the best predicting one by F1."""
    return RP.best_model_per_run(score_metrics(spark, data_dir), prediction_metrics(spark, data_dir))
