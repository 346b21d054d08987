"""Activity profiles: who does what, when and how often."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import LOGIN_OP, LOGOUT_OP
from ..functions.time import hour_start

KEY = ["actor_id", "day"]


def hourly_activity(events: DataFrame) -> DataFrame:
    """Per hour of event time: events, logins, logouts and distinct actors."""
    hour = hour_start(F.col("ts")).alias("hour")
    return events.groupBy(hour).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("op_id") == LOGIN_OP).alias("n_logins"),
        F.count_if(F.col("op_id") == LOGOUT_OP).alias("n_logouts"),
        F.countDistinct("actor_id").alias("n_actors"),
    )


def busiest_actors(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` actors by parsed events, with their share of all events.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its own k best and only those reach the final merge.
    """
    counts = events.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n_events"))
    # The total comes from the same per-actor counts, so the log is scanned once.
    total = counts.select(F.sum("n_events")).scalar()
    best = counts.orderBy(F.desc("n_events"), F.asc("actor_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("n_events"), F.asc("actor_id")))
    return best.select(rank.cast("int").alias("rank"), "actor_id", "n_events",
                       (F.col("n_events") / total).alias("share"))


def top_actor_days_per_op(rates_long: DataFrame, top: int = 10) -> DataFrame:
    """Per op, the ``top`` actor-days by rate (rate > 0), ties by actor then day.

    A rank filter over a partitioned window is planned with a group limit
    before the shuffle, so each task forwards at most ``top`` rows per op.
    """
    order = Window.partitionBy("op_id").orderBy(F.desc("rate"), F.asc("actor_id"), F.asc("day"))
    ranked = rates_long.where(F.col("rate") > 0).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "op_id", F.col("rank").cast("int").alias("rank"), "actor_id", "day", "rate")


def op_usage(op_days: DataFrame, dictionary: DataFrame, flagged_counts: DataFrame) -> DataFrame:
    """Per dictionary op: events, actors, actor-days and events on flagged actor-days.

    ``op_days`` is events reduced to (actor_id, day, op_id, n); ``flagged_counts``
    is the long-form count table (op_id, n) of the flagged feature rows.
    """
    usage = op_days.groupBy("op_id").agg(
        F.sum("n").alias("n_events"),
        F.countDistinct("actor_id").alias("n_actors"),
        F.count(F.lit(1)).alias("n_actor_days"),
    )
    flagged = flagged_counts.groupBy("op_id").agg(F.sum("n").alias("n_flagged_events"))
    out = dictionary.select("op_id").join(usage, "op_id", "left").join(flagged, "op_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("op_id",
                      F.coalesce("n_events", zero).alias("n_events"),
                      F.coalesce("n_actors", zero).alias("n_actors"),
                      F.coalesce("n_actor_days", zero).alias("n_actor_days"),
                      F.coalesce(F.col("n_flagged_events").cast("bigint"), zero).alias("n_flagged_events"))


def flagged_rate_profile(labelled: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per (op, is_flagged): actor-days, mean rate and mean share of the unit vector."""
    pairs = labelled.select("is_flagged", F.posexplode(F.arrays_zip("rates", "features")).alias("feature_idx", "v"))
    per_slot = pairs.groupBy("feature_idx", "is_flagged").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("v.rates").alias("mean_rate"),
        F.avg("v.features").alias("mean_share"),
    )
    slots = dictionary.select("op_id", "feature_idx")
    return per_slot.join(slots, "feature_idx").select("op_id", "is_flagged", "n_days", "mean_rate", "mean_share")


def daily_funnel(activity: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per event day: events and actor-days left after each stage."""
    positive = F.col("balanced") & (F.col("online_seconds") > 0)
    stages = activity.groupBy("day").agg(
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).alias("n_actor_days"),
        F.count_if("balanced").alias("n_balanced"),
        F.count_if(positive).alias("n_positive"),
    )
    flagged = labelled.groupBy("day").agg(F.count_if("is_flagged").alias("n_flagged"))
    return stages.join(flagged, "day", "left").select(
        "day", "n_events", "n_actor_days", "n_balanced", "n_positive",
        F.coalesce("n_flagged", F.lit(0).cast("bigint")).alias("n_flagged"))


def actor_activity_summary(activity: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per actor over the whole log: days seen, kept and flagged, and online time."""
    positive = F.col("balanced") & (F.col("online_seconds") > 0)
    per_actor = activity.groupBy("actor_id").agg(
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("balanced").alias("n_balanced"),
        F.count_if(positive).alias("n_positive"),
        F.coalesce(F.sum(F.when(positive, F.col("online_seconds") / F.lit(3600.0))), F.lit(0.0)).alias("total_hours"),
    )
    flagged = labelled.groupBy("actor_id").agg(F.count_if("is_flagged").alias("n_flagged_days"))
    return per_actor.join(flagged, "actor_id", "left").select(
        "actor_id", "n_events", "n_days", "n_balanced", "n_positive", "total_hours",
        F.coalesce("n_flagged_days", F.lit(0).cast("bigint")).alias("n_flagged_days"))


def distinct_actors_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact events and a HyperLogLog++ estimate of distinct actors."""
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("actor_id", rsd).alias("approx_actors"),
    )


def rate_quantiles(rates_long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per op: values count, approximate median and 95th percentile of the rate."""
    q = F.percentile_approx("rate", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return rates_long.groupBy("op_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "op_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def heavy_hitters(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Actors behind at least ``support`` of all events, with estimates of their event counts.

    One pass keeps a frequent-items sketch of at most 10,000 actors in each task, and
    only the sketches are shuffled.  Estimates are at most 0.04% of all events too high.
    """
    top = f"approx_top_k(actor_id, {math.ceil(1 / support)}, 10000)"
    found = events.agg(F.expr(top).alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(support) * F.col("total")).select(F.col("item").alias("actor_id"), F.col("count").alias("est_events"))


def rate_zscores(rates_long: DataFrame) -> DataFrame:
    """Each actor-day's rate per op in standard deviations from that op's mean.

    Per-op statistics are one aggregate (at most one row per dictionary op,
    so the join back is a broadcast of a bounded table).  ``z`` is null when
    an op's rates do not vary.
    """
    stats = rates_long.groupBy("op_id").agg(F.avg("rate").alias("mean_rate"),
                                            F.stddev_pop("rate").alias("std_rate"))
    joined = rates_long.join(F.broadcast(stats), "op_id")
    z = F.try_divide(F.col("rate") - F.col("mean_rate"), F.when(F.col("std_rate") > 0, F.col("std_rate")))
    return joined.select("op_id", "actor_id", "day", "rate", "mean_rate", "std_rate", z.alias("z"))
