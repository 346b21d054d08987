"""What an actor did before: earlier days, earlier events, and who came back.

Nothing here orders an actor's raw events in one task.  They are first reduced
to one row per op and day, per second, or to one sketch per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_seconds

# 2^14 entries a sketch: a standard error of 0.8%, and exact counts below 16,384 actors.
SKETCH_LOG_ENTRIES = 14
WINDOW_DAYS = (1, 7, 28)


def behaviour_changes(activity: DataFrame) -> DataFrame:
    """Cosine of each actor-day's op counts with their sums over the actor's earlier days.

    ``activity`` holds the kept actor-days with ``op_counts``.  Only ops that occur
    take part: an op's total t grows by n on a day, so the squared length of all
    totals grows by n * (2t + n), and running sums of that need no zero-filled vectors.
    """
    ops = activity.select("actor_id", "day", F.explode("op_counts").alias("op", "n")).withColumn("n", F.col("n").cast("double"))
    earlier = Window.partitionBy("actor_id", "op").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ops = ops.withColumn("total", F.coalesce(F.sum("n").over(earlier), F.lit(0.0)))
    days = ops.groupBy("actor_id", "day").agg(
        F.sum(F.col("n") * F.col("total")).alias("product"),
        F.sum(F.col("n") * F.col("n")).alias("own_square"),
        F.sum(F.col("n") * (2 * F.col("total") + F.col("n"))).alias("growth"))
    by_day = Window.partitionBy("actor_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"n_earlier_days": F.count(F.lit(1)).over(before), "total_square": F.sum("growth").over(before)})
    similarity = F.col("product") / (F.sqrt("own_square") * F.sqrt("total_square"))
    return days.where("n_earlier_days > 0").select("actor_id", "day", "n_earlier_days", similarity.alias("similarity"))


def last_activity_before(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Each entry with its actor's last event at or before ``entered_at``, and the seconds between.

    Events and entries of an actor's day are merged in order of time, and the last
    event is carried forward to the entries; days without an event so far take
    that of the last day before them.  Events are reduced to one per actor and
    second first, so a day has at most 86,400 however busy its actor is.
    """
    last = F.struct(F.col("ts").alias("last_ts"), F.col("line_id").alias("last_line_id"), F.col("op_id").alias("last_op_id"))
    seconds = events.groupBy("actor_id", "ts").agg(F.max(last).alias("last"))
    names = ["entry_id", "day", "entered_at"]
    merged = seconds.select("actor_id", F.col("ts").alias("at"), "last").unionByName(
        entries.select("actor_id", F.col("entered_at").alias("at"), F.struct(*names).alias("entry")), allowMissingColumns=True)
    merged = merged.withColumn("at_day", F.to_date("at"))
    within = Window.partitionBy("actor_id", "at_day").orderBy("at", F.col("entry").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("last", F.last("last", ignorenulls=True).over(within)).where("entry is not null")
    before = Window.partitionBy("actor_id").orderBy("at_day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy("actor_id", "at_day").agg(F.max("last").alias("of_day"))
    days = days.select("actor_id", "at_day", F.last("of_day", ignorenulls=True).over(before).alias("earlier"))
    # An entry without an actor has no day to join, and no events either.
    found = found.join(days, ["actor_id", "at_day"], "left").withColumn("last", F.coalesce("last", "earlier"))
    idle = epoch_seconds(F.col("at")) - epoch_seconds(F.col("last.last_ts"))
    return found.select("entry.entry_id", "actor_id", "entry.day", "entry.entered_at", "last.last_line_id", "last.last_op_id", "last.last_ts",
                        idle.cast("bigint").alias("idle_seconds"))


def daily_actor_sketches(events: DataFrame) -> DataFrame:
    """(day, actors): a Theta sketch of each day's actors, of at most 2^14 entries."""
    return events.groupBy("day").agg(F.theta_sketch_agg("actor_id", SKETCH_LOG_ENTRIES).alias("actors"))


def active_and_returning(sketches: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Estimated actors of the days up to each day, and those of them seen in as many days before.

    ``sketches`` has one small row per calendar day; no event is read.
    """
    # Each day's sketch goes to every window that it lies in: this one (0) or the one before (1).
    sizes = F.explode(F.array(*[F.lit(n) for n in window_days])).alias("window_days")
    spread = sketches.select(F.col("day").alias("of_day"), "actors", sizes)
    spread = spread.withColumn("ahead", F.explode(F.sequence(F.lit(0), 2 * F.col("window_days") - 1)))
    spread = spread.select(F.date_add("of_day", F.col("ahead")).alias("day"), "window_days", "actors", (F.col("ahead") >= F.col("window_days")).alias("earlier"))
    spread = spread.join(sketches.select("day"), "day", "left_semi")

    def union(which):
        return F.theta_union_agg(F.when(which, F.col("actors")), SKETCH_LOG_ENTRIES)

    windows = spread.groupBy("day", "window_days").agg(union(~F.col("earlier")).alias("now"), union(F.col("earlier")).alias("before"))
    return windows.select("day", "window_days", F.theta_sketch_estimate("now").alias("n_active"),
                          F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("n_returning"))
