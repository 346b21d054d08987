"""Feature vectors saved by earlier runs: validation, densifying, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import SAVED_WIDTH
from ..functions.vectors import strictly_increasing, with_dense, with_unit_norm


def saved_vector_problem(width: int = SAVED_WIDTH):
    """Expression: why a saved sparse vector is malformed, or null when it is valid."""
    indices, values = F.col("indices"), F.col("values")
    in_range = F.forall(indices, lambda i: (i >= 0) & (i < F.col("size")))
    return (F.when(F.col("size") != F.lit(width), F.lit("wrong_size"))
            .when(F.size(indices) != F.size(values), F.lit("length_mismatch"))
            .when(~in_range, F.lit("index_out_of_range"))
            .when(~strictly_increasing(indices), F.lit("indices_not_increasing"))
            .when(F.exists(values, lambda v: v.isNull()), F.lit("null_value")))


def reload_saved_features(saved: DataFrame, width: int = SAVED_WIDTH) -> DataFrame:
    """Valid saved rows as dense ``features`` arrays of ``width`` slots."""
    valid = saved.where(saved_vector_problem(width).isNull())
    dense = with_dense(valid, "indices", "values", F.col("size"), "features")
    return dense.select("example_id", "label", "features")


def quarantine_saved_features(saved: DataFrame, width: int = SAVED_WIDTH) -> DataFrame:
    """Malformed saved rows with the first reason they fail."""
    problem = saved_vector_problem(width)
    return saved.withColumn("reason", problem).where(F.col("reason").isNotNull())


def normalize_saved_features(dense: DataFrame) -> DataFrame:
    """Reloaded vectors scaled to unit Euclidean norm; zero vectors stay zero."""
    return with_unit_norm(dense, "features", "features")


def saved_feature_profile(dense: DataFrame) -> DataFrame:
    """Per (label, slot): rows, non-zero rows and the mean value, zeros included."""
    per_label = dense.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    slots = (dense.select("label", F.posexplode("features").alias("slot", "x"))
             .groupBy("label", "slot").agg(F.count_if(F.col("x") != 0).alias("n_nonzero"),
                                           F.sum("x").alias("_sum")))
    return slots.join(per_label, "label").select(
        "label", F.col("slot").cast("int").alias("slot"), "n_rows", "n_nonzero",
        (F.col("_sum") / F.col("n_rows")).alias("mean_value"))
