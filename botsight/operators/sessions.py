"""Per actor-day session checks and online time.

The log is reduced in two aggregation levels.  The first groups events by
``(actor_id, day, op_id)``; Spark combines it map-side before the shuffle,
so a bot that writes a tenth of all lines is pre-aggregated in every task
and never lands whole in one.  The second level groups those rows by
``(actor_id, day)`` and holds at most one entry per dictionary op.

Online time follows the job's rule: on a day with as many logins as
logouts, the sum of logout epoch seconds minus the sum of login epoch
seconds.  Logins are never paired with logouts, so overlapping sessions
count twice and the value may be zero or negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import LOGIN_OP, LOGOUT_OP
from ..functions.time import epoch_seconds

KEY = ("actor_id", "day")


def actor_day_ops(events: DataFrame, *split_by: str) -> DataFrame:
    """Events reduced to one row per (actor_id, day, op_id) and any further columns.

    Carries the event count, the sum of epoch seconds and the time range.
    """
    return events.groupBy("actor_id", "day", "op_id", *split_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(epoch_seconds(F.col("ts"))).alias("seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_activity(events: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """One row per actor-day with counts, session checks and op histogram.

    Columns: actor_id, day, n_events, n_ops, first_ts, last_ts, n_login,
    n_logout, balanced, online_seconds (null unless balanced) and
    op_counts, a map from ``feature_idx`` to event count (needs
    ``dictionary``; empty without it).
    """
    return activity_from_ops(actor_day_ops(events), dictionary)


def activity_from_ops(ops: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """``daily_activity`` from rows already reduced by ``actor_day_ops``.

    Streaming jobs keep those per-op totals as state and rebuild the
    actor-days they touch from them.
    """
    if dictionary is not None:
        slots = dictionary.select("op_id", "feature_idx")
        ops = ops.join(slots, "op_id", "left")
    else:
        ops = ops.withColumn("feature_idx", F.lit(None).cast("int"))
    is_login = F.col("op_id") == F.lit(LOGIN_OP)
    is_logout = F.col("op_id") == F.lit(LOGOUT_OP)
    signed = F.when(is_logout, F.col("seconds")).when(is_login, -F.col("seconds")).otherwise(F.lit(0))
    entry = F.when(F.col("feature_idx").isNotNull(), F.struct("feature_idx", "n"))
    per_day = ops.groupBy(*KEY).agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("n_ops"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(is_login, F.col("n"))), F.lit(0)).cast("bigint").alias("n_login"),
        F.coalesce(F.sum(F.when(is_logout, F.col("n"))), F.lit(0)).cast("bigint").alias("n_logout"),
        F.sum(signed).cast("bigint").alias("_signed_seconds"),
        F.map_from_entries(F.collect_list(entry)).alias("op_counts"),
    )
    balanced = F.col("n_login") == F.col("n_logout")
    return (per_day
            .withColumn("balanced", balanced)
            .withColumn("online_seconds", F.when(balanced, F.col("_signed_seconds")))
            .drop("_signed_seconds"))


def actor_days(activity: DataFrame) -> DataFrame:
    """Every actor-day seen before validation, with its event volume."""
    return activity.select(*KEY, "n_events", "n_ops", "first_ts", "last_ts")


def session_counts(activity: DataFrame) -> DataFrame:
    """Login and logout counts per actor-day; balanced also when both are 0."""
    return activity.select(*KEY, "n_login", "n_logout", "balanced")


def balanced_days(activity: DataFrame) -> DataFrame:
    """Actor-days with as many logins as logouts."""
    return activity.where("balanced").select(*KEY, "n_login", "n_logout")


def unbalanced_days(activity: DataFrame) -> DataFrame:
    """Actor-days dropped for unequal counts, with the surplus of logins."""
    return activity.where(~F.col("balanced")).select(
        *KEY, "n_login", "n_logout",
        (F.col("n_login") - F.col("n_logout")).alias("surplus"), "n_events")


def with_hours(activity: DataFrame) -> DataFrame:
    """Adds ``online_hours`` = online_seconds / 3600."""
    return activity.withColumn("online_hours", F.col("online_seconds") / F.lit(3600.0))


def online_hours(activity: DataFrame) -> DataFrame:
    """Online time of each balanced actor-day, in seconds and hours."""
    return with_hours(activity.where("balanced")).select(*KEY, "online_seconds", "online_hours")


def positive_activity(activity: DataFrame) -> DataFrame:
    """Balanced actor-days with strictly positive online time, all columns."""
    return with_hours(activity.where(F.col("balanced") & (F.col("online_seconds") > 0)))


def positive_days(activity: DataFrame) -> DataFrame:
    """The actor-days that become feature rows."""
    return positive_activity(activity).select(*KEY, "online_seconds", "online_hours")


def nonpositive_duration_days(activity: DataFrame) -> DataFrame:
    """Balanced actor-days dropped for zero or negative online time."""
    return activity.where(F.col("balanced") & (F.col("online_seconds") <= 0)).select(
        *KEY, "n_login", "online_seconds")


def session_gaps(events: DataFrame) -> DataFrame:
    """Each login or logout of an actor-day but its first, with the one before and the seconds between.

    Repeated lines count each time.  An actor-day has few session events, so
    ordering them is cheap even for a busy bot.
    """
    order = Window.partitionBy("actor_id", "day").orderBy("ts", "line_id")
    sessions = events.where(F.col("op_id").isin(LOGIN_OP, LOGOUT_OP))
    gap = epoch_seconds(F.col("ts")) - F.lag(epoch_seconds(F.col("ts"))).over(order)
    gaps = sessions.select("line_id", "actor_id", "day", F.lag("op_id").over(order).alias("prev_op_id"), "op_id", "ts", gap.cast("bigint").alias("gap_seconds"))
    return gaps.where(F.col("prev_op_id").isNotNull())


def first_copies(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """The events of parsed lines with their text; equal lines count once, with the smallest ``line_id``.

    ``parts`` sets how many tasks compare them.
    """
    texts = lines.select("actor_id", "ts", "op_id", F.sha2("line", 256).alias("text"), "line_id")
    if parts:
        texts = texts.repartition(parts, "actor_id", "ts", "op_id", "text")
    return texts.groupBy("actor_id", "ts", "op_id", "text").agg(F.min("line_id").alias("line_id"))


def play_sessions(lines: DataFrame) -> DataFrame:
    """One row per login: when it ended, if a logout came next, and the actions until then.

    ``lines`` are parsed lines with their text; equal lines count once.  Sessions
    may cross midnight.  Actions are counted by second first, and by line only in seconds
    with a login or logout; then within hours.  So a busy bot's events are never
    ordered in one task: an hour has at most 3,600 rows besides those of such seconds.
    """
    events = first_copies(lines).withColumns({"hour": F.floor(epoch_seconds(F.col("ts")) / 3600), "session": F.col("op_id").isin(LOGIN_OP, LOGOUT_OP)})
    exact = F.max("session").over(Window.partitionBy("actor_id", "ts"))
    events = events.withColumn("exact", exact).groupBy("actor_id", "hour", "ts", *[F.when(F.col("exact"), F.col(c)).alias(c) for c in ("line_id", "op_id")]).agg(
        F.count_if(~F.col("session")).alias("n"), F.max("session").alias("session"))
    within = Window.partitionBy("actor_id", "hour").orderBy("ts", "line_id")
    # Each action belongs to the last login or logout before it, or to what was open when the hour began.
    nth = F.sum(F.col("session").cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    parts = events.withColumn("nth", nth).groupBy("actor_id", "hour", "nth").agg(
        F.sum("n").alias("n"),
        *[F.max(F.when(F.col("session"), F.col(c))).alias(c) for c in ("line_id", "ts", "op_id")])
    order = Window.partitionBy("actor_id").orderBy("hour", "nth")
    parts = parts.withColumn("part", F.count("op_id").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = parts.where("part > 0").groupBy("actor_id", "part").agg(
        F.sum("n").alias("n_actions"), *[F.max(c).alias(c) for c in ("line_id", "ts", "op_id")])
    after = Window.partitionBy("actor_id").orderBy("part")
    spans = spans.withColumn("logout_ts", F.when(F.lead("op_id").over(after) == LOGOUT_OP, F.lead("ts").over(after)))
    seconds = (epoch_seconds(F.col("logout_ts")) - epoch_seconds(F.col("ts"))).cast("bigint")
    return spans.where(F.col("op_id") == LOGIN_OP).select(
        "line_id", "actor_id", F.col("ts").alias("login_ts"), "logout_ts", seconds.alias("online_seconds"), "n_actions")
