"""Closed-form multinomial naive Bayes, as a distributed aggregate.

With N train rows, D slots, n_c rows of class c and S_cj the sum of slot j
over them: log_prior_c = ln((n_c + 1) / (N + 2)) and log_theta_cj =
ln((S_cj + 1) / (sum_j S_cj + D)).  Whole vectors are added up class by class
in one pass, so each task sends on one vector a class.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bayes_parameters(train: DataFrame, n_slots: int, features_col: str = "features",
                     smoothing: float = 1.0, n_classes: int = 2) -> DataFrame:
    """One row per (class present in train, feature_idx): log_prior, log_theta."""
    # Vectors are exploded only once they are summed: exploding computed rows makes Spark work their arrays out again for each slot.
    classes = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"), Summarizer.sum(array_to_vector(features_col)).alias("sums"))
    everything = Window.partitionBy()
    priors = classes.select(
        "label", "sums",
        (F.log(F.col("n_c") + F.lit(smoothing))
         - F.log(F.sum("n_c").over(everything) + F.lit(n_classes * smoothing))).alias("log_prior"))
    slot_sums = priors.select("label", "log_prior", F.posexplode(vector_to_array("sums")).alias("feature_idx", "s"))
    per_class = Window.partitionBy("label")
    log_theta = F.log(F.col("s") + F.lit(smoothing)) - F.log(F.sum("s").over(per_class) + F.lit(n_slots * smoothing))
    return slot_sums.select("label", F.col("feature_idx").cast("int").alias("feature_idx"), "log_prior", log_theta.alias("log_theta"))
