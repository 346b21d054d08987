"""Feature builds over changing inputs: repeated lines, late lines, daily merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits as A
from ..operators import current
from ..session import run_dir
from ..sources import sinks
from .context import FEATURE_COLUMNS, DetectionInputs

KEY = ["actor_id", "day"]


def compare_builds(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Actor-days whose presence, online hours or rates differ between two builds."""
    a = left.select(*KEY, F.col("online_hours").alias(left_name), F.col("rates").alias("_ra"))
    b = right.select(*KEY, F.col("online_hours").alias(right_name), F.col("rates").alias("_rb"))
    joined = a.join(b, KEY, "full_outer")
    both = F.col(left_name).isNotNull() & F.col(right_name).isNotNull()
    rates_changed = both & ~(F.col("_ra") == F.col("_rb"))
    differs = (~both) | (F.col(left_name) != F.col(right_name)) | rates_changed
    return joined.where(differs).withColumn("rates_changed", rates_changed).drop("_ra", "_rb")


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that change when repeated deliveries of a line are counted once."""
    ctx = DetectionInputs(spark, data_dir)
    dedup = DetectionInputs(spark, data_dir, action_log=A.first_copies(ctx.action_log),
                            op_codes=ctx.op_codes, flagged=ctx.flagged)
    dedup.__dict__["_localized"] = ctx._localized
    changed = compare_builds(ctx.features, dedup.features, "full_hours", "dedup_hours")
    # Copies of one text parse to the same actor-day: extra copies per actor-day.
    repeats = (ctx.parsed.groupBy(*KEY, "line").agg(F.count(F.lit(1)).alias("_copies"))
               .where(F.col("_copies") > 1)
               .groupBy(*KEY).agg(F.sum(F.col("_copies") - 1).alias("n_repeats")))
    return changed.join(repeats, KEY, "left").select(
        *KEY, "full_hours", "dedup_hours",
        F.coalesce(F.col("n_repeats"), F.lit(0)).cast("bigint").alias("n_repeats"))


def on_time_events(parsed: DataFrame, grace_hours: int = 1) -> DataFrame:
    """Events received before their day closed plus ``grace_hours``.

    An actor-day's features depend only on that day's events, so filtering
    each event against its own day's deadline gives, in one pass, what a
    build made ``grace_hours`` after each day closed would have seen.
    """
    deadline = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(24 + grace_hours))
    return parsed.where(F.col("received_at") < deadline).select("line_id", *KEY, "ts", "op_id")


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor-day features that change between the on-time build and the final one."""
    ctx = DetectionInputs(spark, data_dir)
    on_time = ctx.with_events(on_time_events(ctx.parsed))
    changed = compare_builds(on_time.features, ctx.features, "on_time_hours", "final_hours")
    return changed.select(*KEY, "on_time_hours", "final_hours", "rates_changed")


# Daily merge -----------------------------------------------------------------------

def _batch_days(action_log: DataFrame) -> list:
    """Calendar days of receipt, in order (one small row per day)."""
    rows = action_log.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


EVENT_SCHEMA = "line_id bigint, actor_id string, ts timestamp_ntz, op_id string, day date, batch string"


def store_events(ctx: DetectionInputs, batch_days: list, store_path: str) -> None:
    """Parse the lines of all these receipt days in one pass into a store partitioned by (day, batch).

    Writing a batch again replaces its own partitions, so a repeated run is idempotent.
    """
    batch = F.coalesce(F.to_date("received_at").cast("string"), F.lit(str(None)))
    lines = ctx.action_log.where(batch.isin([str(d) for d in batch_days]))
    if batch_days[0] is not None:
        # A time range reaches the parquet scan (row-group statistics; the log is written
        # in receipt order), so a run for one new day does not read the whole log.
        lines = lines.where(F.col("received_at") >= F.lit(str(batch_days[0])).cast("timestamp_ntz"))
    events = ctx.with_lines(lines).parsed.select("line_id", *KEY, "ts", "op_id", batch.alias("batch"))
    # Few files a partition, however many tasks have read its lines.
    sinks.write_partitioned(events.hint("rebalance", "day", "batch"), store_path, ["day", "batch"])


def merge_batch(ctx: DetectionInputs, batch_day, waiting: list, store_path: str, table_path: str) -> None:
    """Merge the actor-days that one receipt day's stored events touch into the table.

    Touched actor-days are recomputed from the stored events of their days
    (partition pruning reads only those days), without those of the ``waiting``
    receipt days, whose turn comes later.  They are replaced in the table of
    current actor-days, of which only the touched days are rewritten.
    """
    stored = sinks.read_if_there(ctx.spark, store_path, EVENT_SCHEMA)
    touched = stored.where(F.col("batch") == str(batch_day)).select(*KEY).distinct()
    touched_days = [r["day"] for r in touched.select("day").distinct().collect()]
    if touched_days:
        received = stored.where(F.col("day").isin(touched_days) & ~F.col("batch").isin([str(d) for d in waiting]))
        day_events = received.join(touched, KEY, "left_semi")
        current.update(touched, ctx.with_events(day_events.drop("batch")).rated, table_path)


def run_daily_upsert(ctx: DetectionInputs, output_dir: str) -> DataFrame:
    """Process receipt days in order, resuming after the last completed batch."""
    spark = ctx.spark
    ctx.require_session_ops()
    out = output_dir.rstrip("/")
    progress = f"{out}/progress"
    done = {r["batch"] for r in sinks.read_if_there(spark, progress, "batch string").collect()}
    batch_days = [d for d in _batch_days(ctx.action_log) if str(d) not in done]
    if batch_days:
        store_events(ctx, batch_days, f"{out}/events")
    for i, batch_day in enumerate(batch_days):
        merge_batch(ctx, batch_day, batch_days[i + 1:], f"{out}/events", f"{out}/actor_days")
        marker = spark.createDataFrame([(str(batch_day),)], "batch string")
        marker.write.mode("append").parquet(progress)
    return current.features(spark, f"{out}/actor_days", ctx.flagged, ctx.on_missing_day).select(*FEATURE_COLUMNS)


def daily_feature_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The feature table kept current by merging each receipt day's lines."""
    return run_daily_upsert(DetectionInputs(spark, data_dir), output_dir or run_dir(spark, "upsert"))
