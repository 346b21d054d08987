"""Models that are chosen, saved and applied to days they were not trained on.

Each report is a function of (spark, data_dir) that writes its models and its
ranked list under ``output_dir``, or under a new folder of the session's shared folder.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..constants import SCORING_MODELS
from ..functions.hashing import key_hash32
from ..operators import curves as CV
from ..operators import features as FT
from ..operators import models as M
from ..operators.ranking import global_rank
from ..session import run_dir
from ..sources import sinks
from .context import DetectionInputs
from .model_reports import KEY, materialized

NEW_DAYS = 7
PENALTIES = (0.0, 0.001, 0.01, 0.1)
FOLDS = 3
# Solvers run many short jobs; some at once keep the executors busy.
PARALLEL_FITS = 8
# Examples that one task of a solver's step goes through; more tasks would cost more than they save.
EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class Suspects:
    """A saved model applied to the latest days: their rows with ``features`` and ``suspicion``."""

    rows: DataFrame
    weights: list[float]
    path: str


def has_both_labels(rows: DataFrame) -> bool:
    """Whether ``label`` takes both values, as every classifier needs."""
    return rows.select("label").distinct().count() == 2


def score_new_days(ctx: DetectionInputs, rows: DataFrame, path: str, new_days: int = NEW_DAYS) -> Suspects:
    """Train on all but the latest days, save the model, reload it and score those days.

    ``rows`` are kept actor-days with unit-length ``features``.  Only the training
    days must be covered by the flagged list, and no flag of a new day is used.
    """
    latest = rows.agg(F.max("day")).first()[0]
    is_new = F.col("day") > F.date_sub(F.lit(latest).cast("date"), new_days)
    train = FT.attach_labels(rows.where(~is_new), ctx.flagged)
    if not has_both_labels(train):
        raise ValueError(f"the days before the last {new_days} need flagged and normal actor-days to train on")
    M.fit("logistic", train).save(f"{path}/model")
    model = LogisticRegressionModel.load(f"{path}/model")
    scored = M.score(model, rows.where(is_new), "logistic").withColumn("suspicion", 1 - F.col("score")).drop("score")
    return Suspects(scored, model.coefficients.toArray().tolist(), path)


def write_ranked(rows: DataFrame, by: str, path: str) -> DataFrame:
    """Rank rows by a column, highest first and nulls last, ties by key; store the list in that order."""
    ranked = global_rank(rows, [F.desc_nulls_last(by), F.asc("actor_id"), F.asc("day")])
    sinks.write_table(ranked.orderBy("rank"), path)
    return rows.sparkSession.read.parquet(path)


def _kept_days(ctx: DetectionInputs) -> DataFrame:
    return FT.normalize(ctx.rated).select(*KEY, "features")


def rank_new_suspects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The latest week's actor-days ranked by how much a model of the earlier days suspects them."""
    ctx = DetectionInputs(spark, data_dir)
    path = (output_dir or run_dir(spark, "suspects")).rstrip("/")
    with materialized(_kept_days(ctx)) as rows:
        new = FT.attach_labels(score_new_days(ctx, rows, path).rows, ctx.flagged, on_missing_day="normal")
        ranked = write_ranked(new.select(*KEY, "suspicion", "is_flagged"), "suspicion", f"{path}/ranked")
    return ranked.select("rank", *KEY, "suspicion", "is_flagged")


def explain_suspects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How much each action of the latest week's actor-days speaks for plugin use.

    The model's log-odds are a sum over ops of weight times feature, so each term is that op's contribution.
    """
    ctx = DetectionInputs(spark, data_dir)
    path = (output_dir or run_dir(spark, "explained")).rstrip("/")
    with materialized(_kept_days(ctx)) as rows:
        found = score_new_days(ctx, rows, path)
        weights = spark.createDataFrame(list(enumerate(found.weights)), "feature_idx int, weight double")
        names = ctx.op_codes.groupBy("op_id").agg(F.max_by("op_name", "line_no").alias("op_name"))
        ops = ctx.dictionary.select("op_id", "feature_idx").join(weights, "feature_idx").join(names, "op_id")
        used = found.rows.select(*KEY, "suspicion", F.posexplode("features").alias("feature_idx", "value")).where("value > 0")
        # The model's positive class is normal play.
        terms = used.join(F.broadcast(ops), "feature_idx").withColumn("contribution", -F.col("weight") * F.col("value"))
        place = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("contribution"), "op_id"))
        sinks.write_table(terms.select(*KEY, "suspicion", place.alias("place"), "op_id", "op_name", "contribution"), f"{path}/explained")
    return spark.read.parquet(f"{path}/explained")


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Adds ``fold``: all days of an actor lie in one."""
    return rows.withColumn("fold", F.pmod(key_hash32(F.col("actor_id")), F.lit(folds)).cast("int"))


def usable_folds(rows: DataFrame, folds: int = FOLDS) -> list[tuple[int, bool]]:
    """(fold, whether its held-out rows have both labels) of the folds whose training rows have both."""
    labels: dict[int, set[float]] = {fold: set() for fold in range(folds)}
    for r in rows.select("fold", "label").distinct().collect():  # at most two rows a fold
        labels[r["fold"]].add(r["label"])
    others = {fold: set().union(*(v for f, v in labels.items() if f != fold)) for fold in labels}
    return [(fold, len(labels[fold]) == 2) for fold in labels if len(others[fold]) == 2]


@contextmanager
def stored_for_fits(df: DataFrame):
    """Write ``df`` once, read it back in as few parts as its size needs and keep it cached for the block."""
    path = run_dir(df.sparkSession, "examples")
    sinks.write_table(df, path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    # At least two parts: a union of one-part tables, such as the scores of all folds, would be a single task.
    rows = stored.coalesce(stored.count() // EXAMPLES_PER_TASK + 2).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fit_all(rows: DataFrame, settings: list[tuple[str, float | None, int]]) -> list[DataFrame]:
    """Held-out scores of each (model, penalty, fold), trained on the other folds; some fits run side by side."""

    def scores(setting):
        name, penalty, fold = setting
        model = M.fit(name, rows.where(F.col("fold") != fold), penalty=penalty)
        return M.score(model, rows.where(F.col("fold") == fold), name).withColumns({"model": F.lit(name), "penalty": F.lit(penalty).cast("double")})

    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(rows.sparkSession)(scores), settings)


def compare_penalties(rows: DataFrame, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Mean held-out ROC area of each scoring model and L2 penalty, and which penalty is the model's best.

    ``rows`` have ``fold``, ``label`` and ``features``.  Folds in which the training or the held-out rows lack a
    label are left out; without any left the area is null and nothing is best.
    """
    folds = [fold for fold, both in usable_folds(rows) if both]
    settings = [(name, penalty) for name in SCORING_MODELS for penalty in penalties]
    table = rows.sparkSession.createDataFrame(settings, "model string, penalty double")
    if folds:
        scores = reduce(DataFrame.unionByName, fit_all(rows, [(*s, fold) for s in settings for fold in folds]))
        # The areas read the scores several times, so the models are applied once.
        scores = scores.select("model", "penalty", "fold", "label", "score").checkpoint()
        areas = CV.score_metrics(scores, ["model", "penalty", "fold"])
        areas = areas.groupBy("model", "penalty").agg(F.avg("area_roc").alias("mean_area_roc"))
    else:
        areas = table.select("model", "penalty", F.lit(None).cast("double").alias("mean_area_roc"))
    place = F.row_number().over(Window.partitionBy("model").orderBy(F.desc_nulls_last("mean_area_roc"), "penalty"))
    return table.join(areas, ["model", "penalty"]).select(
        "model", "penalty", F.lit(len(folds)).alias("n_folds"), "mean_area_roc", ((place == 1) & F.col("mean_area_roc").isNotNull()).alias("is_best"))


def tune_penalties(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The L2 penalties of the scoring models compared by cross-validation; the best are refitted on all rows and saved."""
    path = (output_dir or run_dir(spark, "tuned")).rstrip("/")
    with stored_for_fits(with_folds(FT.normalize(DetectionInputs(spark, data_dir).features)).select(*KEY, "label", "features", "fold")) as rows:
        sinks.write_table(compare_penalties(rows), f"{path}/penalties")
        report = spark.read.parquet(f"{path}/penalties")
        for r in report.where("is_best").collect():  # one row a model
            M.fit(r["model"], rows, penalty=r["penalty"]).save(f"{path}/{r['model']}")
    return report


def doubtful_labels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All labelled actor-days ranked by how much a model that never saw their actor doubts the label."""
    path = (output_dir or run_dir(spark, "doubtful")).rstrip("/")
    with stored_for_fits(with_folds(FT.normalize(DetectionInputs(spark, data_dir).features)).select(*KEY, "label", "is_flagged", "features", "fold")) as rows:
        folds = [fold for fold, _ in usable_folds(rows)]
        unscored = rows.where(~F.col("fold").isin(folds)).withColumn("score", F.lit(None).cast("double"))
        scored = [s.select(*unscored.columns) for s in fit_all(rows, [("logistic", None, fold) for fold in folds])]
        suspicion = 1 - F.col("score")
        judged = reduce(DataFrame.unionByName, scored, unscored).select(
            *KEY, "is_flagged", suspicion.alias("suspicion"), F.when(F.col("is_flagged"), 1 - suspicion).otherwise(suspicion).alias("doubt"))
        ranked = write_ranked(judged, "doubt", f"{path}/ranked")
    return ranked.select("rank", *KEY, "is_flagged", "suspicion", "doubt")
