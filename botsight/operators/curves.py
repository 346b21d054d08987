"""Exact threshold curves and areas for scored hold-out rows.

Every distinct score of a group is a threshold; a row counts as predicted
positive when its score is at or above it.  Computing cumulative counts
with one window per group would put a whole group in one task, so the work
is spread instead:

1. aggregate rows by (group, score) into positive and negative counts;
2. cut each group's distinct scores into buckets at approximate quantiles;
3. total each bucket (a small table) and add up the buckets above it;
4. take running sums inside each bucket and add that offset.

Each trapezoid of the ROC and PR areas needs only its own threshold row:
the previous point is the running count minus the row's own counts.  The
areas are then a plain aggregate.

A group is the curve of one model and run, so the quantiles (a row for each group)
and bucket totals are small tables.  They are broadcast, and score rows never
meet on the few group keys alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
DEFAULT_BINS = 1000


def _quantile_bounds(df: DataFrame, groups: list[str], value: str, n_buckets: int,
                     accuracy: int = 10_000) -> DataFrame:
    fractions = [k / n_buckets for k in range(1, n_buckets)]
    if not fractions:
        return df.select(*groups).distinct().withColumn("_bounds", F.array().cast("array<double>"))
    return df.groupBy(*groups).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(f) for f in fractions]), accuracy)
        .cast("array<double>").alias("_bounds"))


def _bucket(score: Column) -> Column:
    # Bucket 0 holds the highest scores; equal scores share a bucket.
    return F.size(F.filter(F.col("_bounds"), lambda b: b > score))


def score_counts(scored: DataFrame, groups: list[str], positive_label: float = 1.0,
                 negate: bool = False, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Positive and negative rows per (group, distinct score)."""
    negative_label = 1.0 - positive_label
    score = -F.col(score_col) if negate else F.col(score_col)
    rows = scored.where(F.col(score_col).isNotNull()).select(
        *groups, score.alias("score"), F.col(label_col).alias("label"))
    return rows.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == F.lit(positive_label)).alias("pos"),
        F.count_if(F.col("label") == F.lit(negative_label)).alias("neg"),
    )


def cumulative_counts(counts: DataFrame, groups: list[str], n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds tp, fp (rows at or above each score) and group totals P, N."""
    bounds = _quantile_bounds(counts, groups, "score", n_buckets)
    bucketed = counts.join(F.broadcast(bounds), groups).withColumn("_bucket", _bucket(F.col("score"))).drop("_bounds")
    totals = bucketed.groupBy(*groups, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    # Per group at most n_buckets rows: windows here run over a small table.
    above = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups, "_bucket",
        F.coalesce(F.sum("_bpos").over(above), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(above), F.lit(0)).alias("_oneg"),
        F.sum("_bpos").over(whole).alias("P"),
        F.sum("_bneg").over(whole).alias("N"),
    )
    running = Window.partitionBy(*groups, "_bucket").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = bucketed.select(
        "*",
        F.sum("pos").over(running).alias("_rpos"),
        F.sum("neg").over(running).alias("_rneg"),
    )
    joined = within.join(F.broadcast(offsets), [*groups, "_bucket"])
    return joined.select(
        *groups, "score", "pos", "neg",
        (F.col("_opos") + F.col("_rpos")).cast("bigint").alias("tp"),
        (F.col("_oneg") + F.col("_rneg")).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
    )


def _precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp.cast("double"), (tp + fp).cast("double"))


def threshold_curve(scored: DataFrame, groups: list[str], positive_label: float = 1.0,
                    negate: bool = False, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Precision, recall and F1 at every distinct score of each group."""
    cum = cumulative_counts(score_counts(scored, groups, positive_label, negate), groups, n_buckets)
    precision = _precision(F.col("tp"), F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double"))
    f1 = F.when(recall.isNull(), F.lit(None).cast("double")).when(
        precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return cum.select(*groups, F.col("score").alias("threshold"), "tp", "fp",
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def curve_areas(cum: DataFrame, groups: list[str]) -> DataFrame:
    """ROC and PR trapezoid areas from the cumulative counts of each group.

    PR starts at (0, precision at the highest threshold); ``area_pr_start_one``
    starts at (0, 1) instead.  Areas are null when a class is absent.
    """
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    roc = (fp - prev_fp) / N * (tp / P + prev_tp / P) / 2
    precision = tp / (tp + fp)
    first = (prev_tp + prev_fp) == 0
    prev_precision = F.when(first, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    prev_precision_one = F.when(first, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    width = (tp - prev_tp) / P
    pr = width * (precision + prev_precision) / 2
    pr_one = width * (precision + prev_precision_one) / 2
    defined = (F.col("P") > 0) & (F.col("N") > 0)
    parts = cum.select(*groups, "pos", "neg", "P", "N",
                       F.when(defined, roc).alias("_roc"),
                       F.when(defined, pr).alias("_pr"),
                       F.when(defined, pr_one).alias("_pr_one"))
    return parts.groupBy(*groups).agg(
        (F.sum("pos") + F.sum("neg")).cast("bigint").alias("n"),
        F.first("P").alias("n_positive"),
        F.sum("_roc").alias("area_roc"),
        F.sum("_pr").alias("area_pr"),
        F.sum("_pr_one").alias("area_pr_start_one"),
    )


def score_metrics(scored: DataFrame, groups: list[str], positive_label: float = 1.0,
                  negate: bool = False, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """n, n_positive and the exact ROC and PR areas of each group."""
    cum = cumulative_counts(score_counts(scored, groups, positive_label, negate), groups, n_buckets)
    return curve_areas(cum, groups)


def binned_score_metrics(scored: DataFrame, groups: list[str], n_bins: int = DEFAULT_BINS,
                         positive_label: float = 1.0) -> DataFrame:
    """ROC and PR areas from at most ``n_bins`` score bins per group.

    Bins are cut at approximate quantiles of the rows; every row of a bin
    counts at the bin's lowest score, so each binned point lies on the exact
    curve and the areas differ only by chords over the skipped points.
    """
    rows = scored.where(F.col("score").isNotNull()).select(*groups, "score", "label")
    bounds = _quantile_bounds(rows, groups, "score", n_bins)
    # Rows are counted by score first, so a bin is looked up once for each distinct score.
    counts = score_counts(scored, groups, positive_label)
    binned = counts.join(F.broadcast(bounds), groups).withColumn("_bin", _bucket(F.col("score"))).drop("_bounds")
    per_bin = binned.groupBy(*groups, "_bin").agg(F.min("score").alias("score"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).drop("_bin")
    cum = cumulative_counts(per_bin, groups, n_buckets=1)
    return curve_areas(cum, groups).select(*groups, "area_roc", "area_pr")


def threshold_at_recall(curve: DataFrame, groups: list[str], min_recall: float = 0.9) -> DataFrame:
    """Per group, the highest threshold whose recall reaches ``min_recall``."""
    best = curve.where(F.col("recall") >= F.lit(min_recall)).groupBy(*groups).agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.col("threshold")).alias("_best"))
    return best.select(*groups, "_best.threshold", "_best.precision", "_best.recall", "_best.f1")
