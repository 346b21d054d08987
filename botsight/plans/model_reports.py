"""Model training and comparison, each report a function of (spark, data_dir).

The labelled features are normalised and split once; the split table is
checkpointed to the shared checkpoint folder, which cuts the lineage back
to the raw log, and then persisted while all five models iterate over it.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import PREDICTING_MODELS, SCORING_MODELS, SPLIT_SEED
from ..operators import bayes as B
from ..operators import classification as C
from ..operators import curves as CV
from ..operators import features as FT
from ..operators import models as M
from ..operators import reports as RP
from ..operators import saved as SV
from ..session import run_dir, shared_dir
from ..sources import sinks
from ..sources import tables as T
from .context import DetectionInputs

KEY = ["actor_id", "day"]


def examples_from_features(features: DataFrame, normalize: bool = True) -> DataFrame:
    """Feature rows with ``features`` (unit length or raw rates) and the hash split."""
    rows = FT.normalize(features) if normalize else features.withColumn("features", F.col("rates"))
    return FT.split_examples(rows).select(*KEY, "label", "is_flagged", "features", "split")


@contextmanager
def materialized(df: DataFrame):
    """Checkpoint ``df`` to the shared folder and keep it cached for the block.

    The rows are cached before the checkpoint so that writing it does not
    recompute the lineage; the checkpointed copy is what the block uses, so a
    lost executor re-reads files instead of re-running the whole job.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint(eager=True).persist()
    cached.unpersist()
    try:
        yield stored
    finally:
        stored.unpersist()


def _train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.where(F.col("split") == "train"), examples.where(F.col("split") == "test")


def model_scores(name: str, examples: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a scoring model on train rows; raw score per test row."""
    train, test = _train_test(examples)
    model = M.fit(name, train)
    return M.score(model, test.select(*keys, "label", "features"), name).select(*keys, "label", "score")


def model_predictions(name: str, examples: DataFrame, keys: list[str], with_margin: bool = False) -> DataFrame:
    """Fit a predicting model on train rows; hard prediction per test row."""
    train, test = _train_test(examples)
    model = M.fit(name, train)
    out = M.predict(model, test.select(*keys, "label", "features"), with_margin=with_margin)
    cols = [*keys, "label", "prediction"] + (["margin"] if with_margin else [])
    return out.select(*cols)


def hold_out_scores(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Train the scoring models; their raw scores of the test rows, with ``model``, stored for all later uses."""
    scored = [model_scores(name, examples, keys).withColumn("model", F.lit(name)) for name in SCORING_MODELS]
    return _collect_rows(reduce(DataFrame.unionByName, scored))


def evaluate_models(examples: DataFrame, keys: list[str], scores: DataFrame) -> DataFrame:
    """Train the predicting models too; one row per (model, metric) on test rows.

    The hold-out rows of all scoring models are measured in one grouped pass,
    and likewise those of all predicting models.
    """
    predicted = [model_predictions(name, examples, keys).withColumn("model", F.lit(name))
                 for name in PREDICTING_MODELS]
    predictions = reduce(DataFrame.unionByName, predicted)
    return RP.score_report(CV.score_metrics(scores, ["model"]), ["model"]).unionByName(
        RP.prediction_report(C.prediction_metrics(predictions, ["model"]), ["model"]))


def store_report(report: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write one report per model for ``run_id`` and return that run's stored rows."""
    reports_path = f"{path.rstrip('/')}/reports"
    sinks.write_metric_reports(report.withColumn("run_id", F.lit(run_id)), reports_path)
    stored = sinks.read_metric_reports(report.sparkSession, reports_path)
    return stored.where(F.col("run_id") == F.lit(run_id))


def store_curves(scores: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write the threshold curve of each scored model for ``run_id`` and return that run's stored rows."""
    curves_path = f"{path.rstrip('/')}/curves"
    sinks.write_curves(CV.threshold_curve(scores, ["model"]).withColumn("run_id", F.lit(run_id)), curves_path)
    return sinks.read_curves(scores.sparkSession, curves_path).where(F.col("run_id") == F.lit(run_id))


def run_comparison(examples: DataFrame, path: str, run_id: str, keys: list[str]) -> DataFrame:
    """Record the class balance, fit the five models and store their curves and reports."""
    balance = FT.class_balance(examples).withColumn("run_id", F.lit(run_id))
    sinks.write_partitioned(balance, f"{path.rstrip('/')}/class_balance", ["run_id"])
    scores = hold_out_scores(examples, keys)
    store_curves(scores, path, run_id)
    return store_report(evaluate_models(examples, keys, scores), path, run_id)


def _compare(ctx: DetectionInputs, normalize: bool, output_dir: str | None, run_id: str) -> DataFrame:
    path = output_dir or run_dir(ctx.spark, "models")
    with materialized(examples_from_features(ctx.features, normalize)) as examples:
        stored = run_comparison(examples, path, run_id, KEY)
    return stored.select("model", "metric", "value")


def compare_models(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   run_id: str = "compare") -> DataFrame:
    """Five classifiers on unit-length features, one split, hold-out metrics per model."""
    return _compare(DetectionInputs(spark, data_dir), True, output_dir, run_id)


def compare_models_raw_rates(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             run_id: str = "compare-raw") -> DataFrame:
    """The comparison trained on true rates per hour instead of unit-length vectors."""
    return _compare(DetectionInputs(spark, data_dir), False, output_dir, run_id)


def _single_model(spark: SparkSession, data_dir: str, fn):
    ctx = DetectionInputs(spark, data_dir)
    with materialized(examples_from_features(ctx.features)) as examples:
        return _collect_rows(fn(examples))


def _collect_rows(df: DataFrame) -> DataFrame:
    """Store the hold-out rows once, so the model is not re-applied per action."""
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM margins of the test rows."""
    return _single_model(spark, data_dir, lambda ex: model_scores("svm", ex, KEY))


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression probabilities of normal for the test rows."""
    return _single_model(spark, data_dir, lambda ex: model_scores("logistic", ex, KEY))


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree classes of the test rows."""
    return _single_model(spark, data_dir, lambda ex: model_predictions("tree", ex, KEY))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest classes of the test rows."""
    return _single_model(spark, data_dir, lambda ex: model_predictions("forest", ex, KEY))


def bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive-Bayes classes and class-score margins of the test rows."""
    return _single_model(spark, data_dir, lambda ex: model_predictions("bayes", ex, KEY, with_margin=True))


def bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form naive-Bayes priors and per-slot log probabilities of the train rows."""
    ctx = DetectionInputs(spark, data_dir)
    train = examples_from_features(ctx.features).where(F.col("split") == "train")
    return B.bayes_parameters(train, ctx.n_ops)


def train_on_saved_features(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            run_id: str = "saved") -> DataFrame:
    """The five classifiers trained and measured on reloaded saved vectors."""
    saved = T.read_saved_features(spark, T.table_path(data_dir, "saved_features"))
    dense = SV.normalize_saved_features(SV.reload_saved_features(saved))
    path = output_dir or run_dir(spark, "saved-models")
    with materialized(dense) as stored_dense:
        # The seeded split of checkpointed rows is deterministic, so caching it is enough.
        examples = FT.random_split(stored_dense, seed=SPLIT_SEED).persist()
        try:
            stored = run_comparison(examples, path, run_id, ["example_id"])
        finally:
            examples.unpersist()
    return stored.select("model", "metric", "value")
