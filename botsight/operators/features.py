"""Action-rate features, labels, normalisation and the train/test split.

Vectors are ``array<double>`` columns with one slot per dictionary op, in
ascending ``op_id`` order (``feature_idx``).  They become ML vectors only at
the model boundary, so everything here stays in JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import FLAGGED_LABEL, NORMAL_LABEL
from ..functions.hashing import hash_split
from ..functions.vectors import with_unit_norm

KEY = ("actor_id", "day")
ON_MISSING_DAY = ("error", "drop", "normal")


class UnflaggedDayError(RuntimeError):
    """A kept actor-day's day has no entry in the flagged list at all."""


def zero_filled_counts(n_ops: int):
    """Expression: the ``op_counts`` map as a dense count array of ``n_ops`` slots."""
    slots = F.sequence(F.lit(0), F.lit(n_ops - 1)) if n_ops > 0 else F.array().cast("array<int>")
    return F.transform(slots, lambda i: F.coalesce(F.element_at("op_counts", i), F.lit(0)).cast("double"))


def with_rates(positive: DataFrame, n_ops: int) -> DataFrame:
    """Adds ``counts`` and ``rates`` = counts / online_hours to positive actor-days."""
    counts = zero_filled_counts(n_ops)
    return (positive.withColumn("counts", counts)
            .withColumn("rates", F.transform("counts", lambda c: c / F.col("online_hours"))))


def explode_slots(df: DataFrame, array_col: str, value_col: str, dictionary: DataFrame) -> DataFrame:
    """One row per (row, slot): the array entry with its ``op_id`` and ``feature_idx``.

    Exploding the per-row array (bounded by the dictionary size) replaces a
    cross join of actor-days with ops.
    """
    exploded = df.select(*KEY, F.posexplode(array_col).alias("feature_idx", value_col))
    slots = dictionary.select("op_id", "feature_idx")
    return exploded.join(slots, "feature_idx").select(*KEY, "op_id", "feature_idx", value_col)


def action_counts(rated: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Zero-filled count of every dictionary op per kept actor-day (long form)."""
    out = explode_slots(rated, "counts", "n", dictionary)
    return out.withColumn("n", F.col("n").cast("bigint"))


def action_rates(rated: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Actions per online hour of every dictionary op per kept actor-day (long form)."""
    return explode_slots(rated, "rates", "rate", dictionary)


def flagged_pairs(flagged: DataFrame) -> DataFrame:
    """Distinct (day, actor_id) of the flagged list, ids byte-exact, with repeats counted."""
    return flagged.groupBy("day", "actor_id").agg(F.count(F.lit(1)).alias("n_rows"))


def flagged_by_day(flagged: DataFrame) -> DataFrame:
    """Rows and distinct actors per flagged day."""
    return flagged.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.countDistinct("actor_id").alias("n_actors"))


def unflagged_days(days: DataFrame, flagged: DataFrame) -> DataFrame:
    """Days of ``days`` absent from the flagged list, with their row counts."""
    listed = flagged.select("day").distinct()
    return (days.groupBy("day").agg(F.count(F.lit(1)).alias("n_positive"))
            .join(listed, "day", "left_anti"))


def attach_labels(days: DataFrame, flagged: DataFrame, on_missing_day: str = "error") -> DataFrame:
    """Adds ``is_flagged`` and ``label`` (0.0 flagged, 1.0 normal) to actor-days.

    A flag matches only the same day and byte-identical ``actor_id``; repeated
    flags have no extra effect.  ``on_missing_day`` decides what happens to a
    day the flagged list does not cover: ``"error"`` fails the job when the
    rows are computed, ``"drop"`` removes those rows, ``"normal"`` labels them
    normal.
    """
    if on_missing_day not in ON_MISSING_DAY:
        raise ValueError(f"on_missing_day must be one of {ON_MISSING_DAY}")
    pairs = flagged.select("day", "actor_id").distinct().withColumn("_flag", F.lit(True))
    labelled = days.join(pairs, list(KEY), "left")
    is_flagged = F.coalesce(F.col("_flag"), F.lit(False))
    labelled = labelled.withColumn("is_flagged", is_flagged).drop("_flag")
    if on_missing_day != "normal":
        # Distinct flagged days: one row per calendar day, bounded by the time
        # span rather than the data volume, so it is broadcast; a shuffle on
        # ``day`` alone would put a busy day's rows in one task.
        listed = flagged.select("day").distinct().withColumn("_listed", F.lit(True))
        labelled = labelled.join(F.broadcast(listed), "day", "left")
        if on_missing_day == "error":
            guard = F.when(F.col("_listed").isNull(),
                           F.raise_error(F.concat(F.lit("flagged list has no entry for day "),
                                                  F.col("day").cast("string"))))
            labelled = labelled.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
        else:
            labelled = labelled.where(F.col("_listed").isNotNull())
        labelled = labelled.drop("_listed")
    label = F.when(F.col("is_flagged"), F.lit(FLAGGED_LABEL)).otherwise(F.lit(NORMAL_LABEL))
    return labelled.withColumn("label", label)


def check_flagged_coverage(days: DataFrame, flagged: DataFrame) -> DataFrame:
    """``unflagged_days`` when it is empty; raises ``UnflaggedDayError`` otherwise."""
    missing = unflagged_days(days, flagged)
    rows = missing.orderBy("day").collect()  # one small row per calendar day at most
    if rows:
        listed = ", ".join(f"{r['day']} ({r['n_positive']} rows)" for r in rows[:5])
        raise UnflaggedDayError(f"flagged list has no entry for {len(rows)} kept day(s): {listed}")
    return days.sparkSession.createDataFrame([], missing.schema)


def normalize(df: DataFrame, input_col: str = "rates", output_col: str = "features") -> DataFrame:
    """Scales an array column to unit Euclidean norm; zero vectors stay zero."""
    return with_unit_norm(df, input_col, output_col)


def split_examples(df: DataFrame) -> DataFrame:
    """Adds ``split`` ('train' or 'test'), 70/30 from the key hash."""
    return df.withColumn("split", hash_split(F.col("actor_id"), F.col("day")))


def random_split(df: DataFrame, seed: int = 22, weights=(0.7, 0.3)) -> DataFrame:
    """Adds ``split`` from ``randomSplit(weights, seed)``, unstratified.

    ``randomSplit`` samples each half in its own pass, so ``df`` should be
    materialised (checkpointed) first; then the halves are disjoint and
    complete, and the assignment is reproducible for the same input.
    """
    train, test = df.randomSplit(list(weights), seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def class_balance(split_df: DataFrame) -> DataFrame:
    """Rows per (split, label)."""
    return split_df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def split_leakage(split_df: DataFrame) -> DataFrame:
    """Actors with rows on both sides of the split."""
    per_actor = split_df.groupBy("actor_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if(F.col("label") == F.lit(FLAGGED_LABEL)).alias("n_flagged"),
    )
    return per_actor.where((F.col("n_train") > 0) & (F.col("n_test") > 0))
