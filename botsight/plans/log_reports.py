"""Reports over the parsed log, each a function of (spark, data_dir).

``data_dir`` holds the ``action_log``, ``op_codes`` and ``flagged_players``
parquet tables.  Reports that write files put them in a fresh folder under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits as A
from ..operators import dictionary as D
from ..operators import features as FT
from ..operators import profiles as PR
from ..operators import sessions as S
from ..operators.ranking import global_rank
from ..session import run_dir
from ..sources import sinks
from ..sources import tables as T
from .context import DetectionInputs


def _inputs(spark: SparkSession, data_dir: str) -> DetectionInputs:
    return DetectionInputs(spark, data_dir)


# Parsing and the dictionary ------------------------------------------------

def parse_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events (line_id, actor_id, day, ts, op_id), one per line that parses."""
    return _inputs(spark, data_dir).events


def quarantine_bad_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines that do not parse with the first failing check, written to their own table."""
    ctx = _inputs(spark, data_dir)
    path = f"{(output_dir or run_dir(spark, 'quarantine')).rstrip('/')}/quarantine"
    sinks.write_table(ctx.quarantine, path)
    return spark.read.parquet(path)


def load_op_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary in force: actor position, vector slot and line count per op."""
    ctx = _inputs(spark, data_dir)
    ctx.require_session_ops()
    return ctx.dictionary


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of ops listed more than once, marking the one in force."""
    return D.dictionary_conflicts(T.read_op_codes(spark, T.table_path(data_dir, "op_codes")))


# Flagged list ----------------------------------------------------------------

def flagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, actor_id) flags, byte-exact, with how often each is listed."""
    return FT.flagged_pairs(T.read_flagged(spark, T.table_path(data_dir, "flagged_players")))


def flagged_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct flagged actors per day."""
    return FT.flagged_by_day(T.read_flagged(spark, T.table_path(data_dir, "flagged_players")))


def flagged_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged day: flagged actors, those seen in the log, those labelled."""
    ctx = _inputs(spark, data_dir)
    return A.flagged_coverage(ctx.flagged, ctx.activity)


def whitespace_mismatched_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags that match a logged actor only after trimming white space."""
    ctx = _inputs(spark, data_dir)
    return A.whitespace_mismatched_flags(ctx.flagged, ctx.activity)


def flagged_unknown_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged actors that never occur in the parsed log."""
    ctx = _inputs(spark, data_dir)
    return A.flagged_unknown_actors(ctx.flagged, ctx.events)


def unflagged_days_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept days the flagged list does not cover: none, or the run fails.

    Labelling would fail on these days, so a job runs this check before it.
    """
    ctx = _inputs(spark, data_dir)
    return FT.check_flagged_coverage(S.positive_days(ctx.activity), ctx.flagged)


# Sessions ------------------------------------------------------------------------

def actor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor-day before validation, with its event volume and time range."""
    return S.actor_days(_inputs(spark, data_dir).activity)


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and logouts per actor-day and whether they match."""
    return S.session_counts(_inputs(spark, data_dir).activity)


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive logins and logouts of each actor-day, to audit the online-time rule."""
    return S.session_gaps(_inputs(spark, data_dir).events)


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play session from login to logout, across midnight too."""
    return S.play_sessions(_inputs(spark, data_dir).parsed)


def balanced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor-days with as many logins as logouts."""
    return S.balanced_days(_inputs(spark, data_dir).activity)


def unbalanced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor-days dropped for unequal login and logout counts."""
    return S.unbalanced_days(_inputs(spark, data_dir).activity)


def online_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online seconds and hours of each balanced actor-day."""
    return S.online_hours(_inputs(spark, data_dir).activity)


def positive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced actor-days with strictly positive online time."""
    return S.positive_days(_inputs(spark, data_dir).activity)


def nonpositive_duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced actor-days dropped for zero or negative online time."""
    return S.nonpositive_duration_days(_inputs(spark, data_dir).activity)


def duration_order():
    """Longest online first; ties by actor_id, then day."""
    return [F.desc("online_hours"), F.asc("actor_id"), F.asc("day")]


def longest_online(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Positive actor-days ranked by online time, written as the duration export in that order."""
    ranked = global_rank(S.positive_days(_inputs(spark, data_dir).activity), duration_order())
    ranked = ranked.select("rank", "actor_id", "day", "online_seconds", "online_hours")
    path = f"{(output_dir or run_dir(spark, 'durations')).rstrip('/')}/positive_durations"
    sinks.write_table(ranked.orderBy("rank"), path)
    return spark.read.parquet(path)


def write_audit_exports(ctx: DetectionInputs, path: str) -> DataFrame:
    """Write the four validation exports under ``path``; one row per export with its size."""
    spark = ctx.spark
    stored = run_dir(spark, "activity")
    # The log is read once; all four exports come from the stored actor-days.
    sinks.write_table(ctx.activity.drop("op_counts"), stored)
    activity = spark.read.parquet(stored)
    exports = {
        "all_days": S.actor_days(activity).select("actor_id", "day"),
        "balanced_days": S.balanced_days(activity).select("actor_id", "day"),
        "balanced_durations": S.online_hours(activity).select("actor_id", "day", "online_hours")
        .orderBy(*duration_order()),
        "positive_durations": S.positive_days(activity).select("actor_id", "day", "online_hours")
        .orderBy(*duration_order()),
    }
    sizes = []
    for name, df in exports.items():
        target = f"{path.rstrip('/')}/{name}"
        sinks.write_table(df, target)
        sizes.append(spark.read.parquet(target).select(F.lit(name).alias("export"),
                                                       F.count(F.lit(1)).alias("n_rows")))
    out = sizes[0]
    for extra in sizes[1:]:
        out = out.unionByName(extra)
    return out


def audit_exports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The four validation audit exports, written as files, and their row counts."""
    return write_audit_exports(_inputs(spark, data_dir), output_dir or run_dir(spark, "audits"))


def events_by_day_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events stored partitioned by day; rows and distinct actors per stored day."""
    path = f"{(output_dir or run_dir(spark, 'events')).rstrip('/')}/events"
    sinks.write_events_by_day(_inputs(spark, data_dir).events, path)
    stored = spark.read.parquet(path)
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("n_events"),
                                     F.countDistinct("actor_id").alias("n_actors"))


# Log quality ---------------------------------------------------------------------

def irregular_actor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed actor ids that are not plain digit strings."""
    return A.irregular_actor_ids(_inputs(spark, data_dir).events)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered more than once."""
    return A.duplicate_lines(T.read_action_log(spark, T.table_path(data_dir, "action_log")))


def parse_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and rejected lines per shipping shard and reason."""
    return A.parse_quality_by_source(_inputs(spark, data_dir).classified)


def unknown_op_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Op codes the dictionary lacks, with line and source counts."""
    return A.unknown_op_codes(_inputs(spark, data_dir).quarantine)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: lines received more than an hour after they happened."""
    return A.late_arrivals(_inputs(spark, data_dir).parsed)


# Activity profiles -------------------------------------------------------------

def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events, logins, logouts and distinct actors."""
    return PR.hourly_activity(_inputs(spark, data_dir).events)


def busiest_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty actors with the most parsed events."""
    return PR.busiest_actors(_inputs(spark, data_dir).events)


def approx_distinct_actors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and estimated distinct actors per day."""
    return PR.distinct_actors_per_day(_inputs(spark, data_dir).events)


def approx_busiest_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors behind at least one percent of all parsed events."""
    return PR.heavy_hitters(_inputs(spark, data_dir).events)


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: what survives each stage from parsing to labelled rows."""
    ctx = _inputs(spark, data_dir)
    return PR.daily_funnel(ctx.activity, ctx.labelled)


def actor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: days seen, kept and flagged, and online time."""
    ctx = _inputs(spark, data_dir)
    return PR.actor_activity_summary(ctx.activity, ctx.labelled)
