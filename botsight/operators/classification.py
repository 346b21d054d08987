"""Quality of hard 0/1 predictions: accuracy, precision, recall, F1, confusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(predicted: DataFrame, groups: list[str], positive_label: float = 1.0,
                     prediction_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """tp, fp, fn, tn of each group, in one aggregate."""
    negative_label = 1.0 - positive_label
    pred, label = F.col(prediction_col), F.col(label_col)
    rows = predicted.where(pred.isNotNull())
    return rows.groupBy(*groups).agg(
        F.count_if((pred == positive_label) & (label == positive_label)).alias("tp"),
        F.count_if((pred == positive_label) & (label == negative_label)).alias("fp"),
        F.count_if((pred == negative_label) & (label == positive_label)).alias("fn"),
        F.count_if((pred == negative_label) & (label == negative_label)).alias("tn"),
    )


def prediction_metrics(predicted: DataFrame, groups: list[str], positive_label: float = 1.0,
                       prediction_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """n, accuracy, precision, recall and f1; a zero denominator gives null."""
    pred, label = F.col(prediction_col), F.col(label_col)
    rows = predicted.where(pred.isNotNull())
    agg = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == label).alias("_right"),
        F.count_if((pred == positive_label) & (label == positive_label)).alias("_tp"),
        F.count_if(pred == positive_label).alias("_pp"),
        F.count_if(label == positive_label).alias("_ap"),
    )
    precision = F.try_divide(F.col("_tp").cast("double"), F.col("_pp").cast("double"))
    recall = F.try_divide(F.col("_tp").cast("double"), F.col("_ap").cast("double"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return agg.select(*groups, "n",
                      F.try_divide(F.col("_right").cast("double"), F.col("n").cast("double")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def threshold_predictions(scored: DataFrame, threshold: float, score_col: str = "score") -> DataFrame:
    """Hard predictions from raw scores: 1.0 when the score is strictly above the cut."""
    return scored.withColumn("prediction", F.when(F.col(score_col) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))
