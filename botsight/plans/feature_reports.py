"""Feature-side reports, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import array_sum
from ..operators import features as FT
from ..operators import profiles as PR
from ..operators import saved as SV
from ..operators import sessions as S
from ..session import run_dir
from ..sources import libsvm, sinks
from ..sources import tables as T
from .context import FEATURE_COLUMNS, DetectionInputs


def _inputs(spark: SparkSession, data_dir: str) -> DetectionInputs:
    return DetectionInputs(spark, data_dir)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled count of every dictionary op per kept actor-day."""
    ctx = _inputs(spark, data_dir)
    return FT.action_counts(ctx.rated, ctx.dictionary)


def action_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per online hour of every dictionary op per kept actor-day."""
    ctx = _inputs(spark, data_dir)
    return FT.action_rates(ctx.rated, ctx.dictionary)


def label_actor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept actor-day labelled flagged (0.0) or normal (1.0)."""
    return _inputs(spark, data_dir).labelled.select("actor_id", "day", "is_flagged", "label")


def export_features(ctx: DetectionInputs, path: str, num_files: int | None = None) -> DataFrame:
    """Materialise the labelled features once, then write the LibSVM export from them.

    ``path/table`` holds the feature table (keys kept); ``path/libsvm`` the
    keyless LibSVM text.  A rerun replaces both, once all features are built:
    until then they go to the session's shared folder, so a run that fails,
    for instance on a day that the flagged list lacks, leaves the last export as it was.
    Returns the stored table.
    """
    ctx.require_session_ops()
    spark = ctx.spark
    table_path = f"{path.rstrip('/')}/table"
    built_path = run_dir(spark, "built-features")
    sinks.write_table(ctx.features, built_path)
    sinks.write_table(spark.read.parquet(built_path), table_path)
    stored = spark.read.parquet(table_path)
    libsvm.write_libsvm(stored, f"{path.rstrip('/')}/libsvm", num_files=num_files)
    return stored


def build_labelled_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw logs to one labelled rate vector per kept actor-day, exported as LibSVM."""
    ctx = _inputs(spark, data_dir)
    return export_features(ctx, output_dir or run_dir(spark, "features")).select(*FEATURE_COLUMNS)


def libsvm_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The LibSVM export read back: label and dense un-normalised rates per line."""
    ctx = _inputs(spark, data_dir)
    path = output_dir or run_dir(spark, "libsvm")
    export_features(ctx, path)
    return libsvm.read_libsvm(spark, f"{path.rstrip('/')}/libsvm", ctx.n_ops)


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rate vectors scaled to unit length."""
    ctx = _inputs(spark, data_dir)
    return FT.normalize(ctx.features).select("actor_id", "day", "label", "features")


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled actor-day assigned to train or test from its key hash."""
    return FT.split_examples(_inputs(spark, data_dir).features).select("actor_id", "day", "label", "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged and normal rows on each side of the split."""
    return FT.class_balance(FT.split_examples(_inputs(spark, data_dir).features))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors with days on both sides of the split."""
    return FT.split_leakage(FT.split_examples(_inputs(spark, data_dir).features))


def feature_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each feature vector reproduces its actor-day's event count."""
    ctx = _inputs(spark, data_dir)
    rows = ctx.labelled
    implied = F.round(array_sum(F.col("rates")) * F.col("online_hours")).cast("bigint")
    consistent = (implied == F.col("n_events")) & (F.size("rates") == F.lit(ctx.n_ops))
    return rows.select("actor_id", "day", "n_events", implied.alias("implied"), consistent.alias("consistent"))


def op_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary op: events, actors, actor-days and events on flagged days."""
    ctx = _inputs(spark, data_dir)
    flagged_counts = FT.explode_slots(ctx.labelled.where("is_flagged"), "counts", "n", ctx.dictionary)
    return PR.op_usage(S.actor_day_ops(ctx.events), ctx.dictionary, flagged_counts)


def flagged_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per op and class: actor-days, mean rate and mean share of the action mix."""
    ctx = _inputs(spark, data_dir)
    return PR.flagged_rate_profile(FT.normalize(ctx.features), ctx.dictionary)


def top_actors_per_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per op, the ten kept actor-days with the highest rate."""
    ctx = _inputs(spark, data_dir)
    return PR.top_actor_days_per_op(FT.action_rates(ctx.rated, ctx.dictionary))


def actor_rate_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per op and kept actor-day: the rate in standard deviations from the op's mean."""
    ctx = _inputs(spark, data_dir)
    return PR.rate_zscores(FT.action_rates(ctx.rated, ctx.dictionary))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per op: approximate median and 95th percentile of the rate over kept actor-days."""
    ctx = _inputs(spark, data_dir)
    return PR.rate_quantiles(FT.action_rates(ctx.rated, ctx.dictionary))


# Saved vectors ---------------------------------------------------------------------

def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_saved_features(spark, T.table_path(data_dir, "saved_features"))


def reload_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid saved vectors as dense arrays of width 200."""
    return SV.reload_saved_features(_saved(spark, data_dir))


def saved_feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed saved vectors with the reason they were set aside."""
    return SV.quarantine_saved_features(_saved(spark, data_dir))


def normalize_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloaded saved vectors scaled to unit length."""
    return SV.normalize_saved_features(SV.reload_saved_features(_saved(spark, data_dir)))


def saved_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and slot: how often the slot is non-zero and its mean value."""
    return SV.saved_feature_profile(SV.reload_saved_features(_saved(spark, data_dir)))
