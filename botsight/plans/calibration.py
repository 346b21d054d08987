"""Raw model scores as probabilities of plugin use, so that models can be compared."""

from __future__ import annotations

from functools import reduce
from itertools import groupby, pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import FLAGGED_LABEL
from ..session import run_dir
from ..sources import sinks
from ..sources import tables as T


def calibrate(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``later`` with ``suspicion``: the flagged share that ``earlier`` rows (score, label) had at such a score.

    The share never rises with the score.  Between two scores of the earlier rows it is
    interpolated, and beyond them it is that of the nearest.  Equal scores are combined before the fit.
    """
    shares = earlier.groupBy("score").agg(F.avg((F.col("label") == FLAGGED_LABEL).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="suspicion", isotonic=False).fit(shares)
    return model.transform(later)


def reliability(calibrated: DataFrame, bins: int = 10) -> DataFrame:
    """Mean suspicion against the share that was in fact flagged, per run, model and bin of suspicion."""
    place = F.least(F.floor(F.col("suspicion") * bins), F.lit(bins - 1)).cast("int")
    return calibrated.groupBy("run_id", "model", place.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("suspicion").alias("mean_suspicion"),
        F.avg((F.col("label") == FLAGGED_LABEL).cast("double")).alias("flagged_share"))


def calibrated_suspicion(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each scored hold-out row's probability of plugin use, learned from the same model's run before.

    A model's first run has none to learn from and gives no rows.  ``reliability`` is
    stored beside the result.
    """
    path = (output_dir or run_dir(spark, "calibrated")).rstrip("/")
    scores = T.read_model_scores(spark, T.table_path(data_dir, "model_scores")).where("score IS NOT NULL")
    scores = scores.select("score_id", "run_id", "model", "score", "label")
    runs = sorted((r["model"], r["run_id"]) for r in scores.select("model", "run_id").distinct().collect())  # one row a model and run
    found = [scores.where("false").withColumn("suspicion", F.lit(None).cast("double"))]
    for model, own in groupby(runs, key=lambda r: r[0]):
        rows = scores.where(F.col("model") == model)
        for (_, before), (_, now) in pairwise(own):
            found.append(calibrate(rows.where(F.col("run_id") == before), rows.where(F.col("run_id") == now)))
    sinks.write_table(reduce(DataFrame.unionByName, found), f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    sinks.write_table(reliability(stored), f"{path}/reliability")
    return stored.select("score_id", "run_id", "model", "score", "suspicion")
