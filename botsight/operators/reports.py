"""Metric reports: one (metric, value) row per model and run, and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _melt(df: DataFrame, groups: list[str], metrics: dict[str, str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                      for name, col in metrics.items()])
    return df.select(*groups, F.inline(pairs))


def score_report(areas: DataFrame, groups: list[str]) -> DataFrame:
    """areaUnderROC and areaUnderPR rows from a score-metrics table."""
    return _melt(areas, groups, {"areaUnderROC": "area_roc", "areaUnderPR": "area_pr"})


def prediction_report(metrics: DataFrame, groups: list[str]) -> DataFrame:
    """accuracy, precision, recall and f1Measure rows from a prediction-metrics table."""
    return _melt(metrics, groups, {"accuracy": "accuracy", "precision": "precision",
                                   "recall": "recall", "f1Measure": "f1"})


def run_over_run(report: DataFrame) -> DataFrame:
    """Each (model, metric) compared between consecutive runs that both have it."""
    runs = report.select("run_id").distinct()
    # One row per run: a small table, so the unpartitioned window is cheap.
    previous = runs.select("run_id", F.lag("run_id").over(Window.orderBy("run_id")).alias("previous_run"))
    current = report.join(previous.where(F.col("previous_run").isNotNull()), "run_id")
    before = report.select("model", "metric", F.col("run_id").alias("previous_run"),
                           F.col("value").alias("previous_value"))
    joined = current.join(before, ["model", "metric", "previous_run"])
    return joined.select("model", "metric", "previous_run", "run_id", "previous_value", "value",
                         (F.col("value") - F.col("previous_value")).alias("change"))


def best_model_per_run(areas: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per run: the model with the largest ROC area and the one with the largest F1.

    Ties go to the alphabetically first model; null values never win.  The
    inputs hold one row per (run, model), so the per-run window is small.
    """
    def best(df: DataFrame, value: str, kind: str) -> DataFrame:
        order = Window.partitionBy("run_id").orderBy(F.desc(value), F.asc("model"))
        ranked = df.where(F.col(value).isNotNull()).withColumn("_rank", F.row_number().over(order))
        return ranked.where(F.col("_rank") == 1).select(
            "run_id", F.lit(kind).alias("kind"), "model", F.col(value).alias("value"))
    return best(areas, "area_roc", "score").unionByName(best(predictions, "f1", "prediction"))


def model_agreement(scores: DataFrame, models: tuple[str, ...] = ("tree", "forest", "bayes")) -> DataFrame:
    """Per run: examples predicted by every model, and how often they agree and are right."""
    rows = scores.where(F.col("prediction").isNotNull() & F.col("model").isin(*models))
    wide = rows.groupBy("run_id", "example_id").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(f"_p_{m}") for m in models],
        *[F.max(F.when(F.col("model") == m, F.col("label"))).alias(f"_l_{m}") for m in models],
    )
    predicted = [F.col(f"_p_{m}") for m in models]
    right = [F.col(f"_p_{m}") == F.col(f"_l_{m}") for m in models]
    every = _all([p.isNotNull() for p in predicted])
    agree = _all([p == predicted[0] for p in predicted[1:]])
    return wide.where(every).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(agree).alias("n_all_agree"),
        F.count_if(_all(right)).alias("n_all_right"),
        F.count_if(_all([~r for r in right])).alias("n_all_wrong"),
    )


def _all(conditions):
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out
