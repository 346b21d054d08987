"""Structured Streaming versions of the parsing and feature jobs.

Every job reads the raw log as a stream, keeps its progress in a checkpoint
folder (under the session's shared checkpoint folder unless given) and
writes through idempotent ``foreachBatch`` sinks, so it survives stops,
restarts and replayed micro-batches without losing or doubling rows.
``available_now=True`` processes what is there and stops; ``False`` keeps
running until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import LOG_YEAR
from ..functions.time import epoch_seconds, hour_start, seconds_between
from ..operators import current
from ..operators import dictionary as D
from ..operators import features as FT
from ..operators import parse as PA
from ..operators import sessions as S
from ..session import run_dir
from ..sources import sinks
from ..sources import tables as T
from ..streaming.batches import latest_rows, write_batch
from .sources import flag_stream, log_stream

KEY = ["actor_id", "day"]
FEATURE_COLUMNS = ("actor_id", "day", "online_hours", "is_flagged", "label", "rates")
FEATURES_SCHEMA = ("actor_id string, day date, online_hours double, is_flagged boolean, label double, "
                   "rates array<double>")


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append"):
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _dictionary(spark: SparkSession, op_codes_path: str):
    dictionary, info = D.localize(D.load_op_dictionary(T.read_op_codes(spark, op_codes_path)))
    D.require_session_ops(info)
    return dictionary, info


# Parsing ------------------------------------------------------------------------

def parse_stream(lines: DataFrame, dictionary: DataFrame, output_dir: str, checkpoint: str,
                 available_now: bool = True, year: int | None = LOG_YEAR):
    """Append parsed events to ``output_dir/events`` and bad lines to ``output_dir/quarantine``.

    Each table reads the batch's files itself: kept in memory, the text of a batch is many times as large as they are.
    """
    out = output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(PA.parse_action_log(batch, dictionary, year), batch_id, f"{out}/events")
        write_batch(PA.quarantine_bad_lines(batch, dictionary, year), batch_id, f"{out}/quarantine")

    return _start(lines, handle, checkpoint, available_now)


def streaming_event_parse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the log as a stream; the events table after all input."""
    out = output_dir or run_dir(spark, "stream-parse")
    dictionary, _ = _dictionary(spark, T.table_path(data_dir, "op_codes"))
    lines = log_stream(spark, T.table_path(data_dir, "action_log"))
    parse_stream(lines, dictionary, out, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/events").select(*PA.EVENT_COLUMNS)


# Actor-day features ------------------------------------------------------------

def op_totals_stream(lines: DataFrame, dictionary: DataFrame, year: int | None = LOG_YEAR) -> DataFrame:
    """Running per (actor_id, day, op_id) totals of parsed lines; no lateness cut-off."""
    events = PA.parse_action_log(lines, dictionary, year)
    return events.groupBy("actor_id", "day", "op_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(epoch_seconds(F.col("ts"))).alias("seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def rated_from_ops(ops: DataFrame, dictionary: DataFrame, n_ops: int) -> DataFrame:
    """Rates of the actor-days in ``ops`` that currently qualify."""
    return FT.with_rates(S.positive_activity(S.activity_from_ops(ops, dictionary)), n_ops)


def actor_day_feature_stream(lines: DataFrame, dictionary: DataFrame, n_ops: int,
                             output_dir: str, checkpoint: str, available_now: bool = True):
    """Keep ``output_dir/actor_days`` equal to the state of all actor-days seen so far.

    The streaming aggregation holds per-op totals as checkpointed state and
    emits the changed ones each batch.  They replace the earlier totals of
    their days in ``output_dir/op_totals``, so a batch reads one current row per
    key however many batches came before, and rebuilds the touched actor-days.
    """
    out = output_dir.rstrip("/")

    def handle(changed_ops: DataFrame, batch_id: int) -> None:
        spark = changed_ops.sparkSession
        changed_ops = changed_ops.checkpoint(eager=True)
        touched = changed_ops.select(*KEY).distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        if not days:
            return
        sinks.upsert_by_day(changed_ops, [*KEY, "op_id"], f"{out}/op_totals")
        totals = spark.read.schema(changed_ops.schema).parquet(f"{out}/op_totals").where(F.col("day").isin(days))
        ops = totals.join(touched, KEY, "left_semi")
        current.update(touched, rated_from_ops(ops, dictionary, n_ops), f"{out}/actor_days")

    return _start(op_totals_stream(lines, dictionary), handle, checkpoint, available_now, "update")


def streaming_actor_day_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Actor-day features maintained from the log stream; the table after all input."""
    out = output_dir or run_dir(spark, "stream-features")
    dictionary, info = _dictionary(spark, T.table_path(data_dir, "op_codes"))
    flagged = T.read_flagged(spark, T.table_path(data_dir, "flagged_players"))
    lines = log_stream(spark, T.table_path(data_dir, "action_log"))
    actor_day_feature_stream(lines, dictionary, info.n_ops, out, f"{out}/checkpoint")
    return current.features(spark, f"{out}/actor_days", flagged).select(*FEATURE_COLUMNS)


# Day close by watermark ----------------------------------------------------------

def event_time(ts):
    """An instant for watermarks: the wall-clock value read as UTC, zone-independent."""
    return F.timestamp_seconds(epoch_seconds(ts))


def closed_day_feature_stream(lines: DataFrame, dictionary: DataFrame, n_ops: int, flagged: DataFrame,
                              output_dir: str, checkpoint: str, lateness: str = "2 hours",
                              available_now: bool = True):
    """Emit each actor-day's features once, when event time passes its end plus ``lateness``.

    Per-op totals are aggregated in one-day event-time windows under a
    watermark; in append mode a window's totals are emitted once it closes
    and its state is dropped, and lines arriving for a closed day are
    discarded.  All ops of an actor-day share the window, so they arrive in
    the same micro-batch and the features are final when written.
    """
    out = output_dir.rstrip("/")
    events = PA.parse_action_log(lines, dictionary).withColumn("_event_time", event_time(F.col("ts")))
    totals = (events.withWatermark("_event_time", lateness)
              .groupBy("actor_id", "day", "op_id", F.window("_event_time", "1 day").alias("_window"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(epoch_seconds(F.col("ts"))).alias("seconds"),
                   F.min("ts").alias("first_ts"),
                   F.max("ts").alias("last_ts"))
              .drop("_window"))

    def handle(closed_ops: DataFrame, batch_id: int) -> None:
        closed = FT.attach_labels(rated_from_ops(closed_ops, dictionary, n_ops), flagged)
        write_batch(closed.select(*FEATURE_COLUMNS), batch_id, f"{out}/features")

    return _start(totals, handle, checkpoint, available_now, "append")


def streaming_day_close_watermark(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                  lateness: str = "2 hours") -> DataFrame:
    """Features of the actor-days closed by the watermark, each emitted once."""
    out = output_dir or run_dir(spark, "stream-close")
    dictionary, info = _dictionary(spark, T.table_path(data_dir, "op_codes"))
    flagged = T.read_flagged(spark, T.table_path(data_dir, "flagged_players"))
    lines = log_stream(spark, T.table_path(data_dir, "action_log"))
    closed_day_feature_stream(lines, dictionary, info.n_ops, flagged, out, f"{out}/checkpoint", lateness)
    return sinks.read_if_there(spark, f"{out}/features", FEATURES_SCHEMA).select(*FEATURE_COLUMNS)


# Late-line monitor ------------------------------------------------------------------

def late_line_stream(lines: DataFrame, dictionary: DataFrame, output_dir: str, checkpoint: str,
                     late_after_seconds: float = 3600.0, available_now: bool = True):
    """Per hour of arrival, parsed lines and those more than an hour late, kept current."""
    out = output_dir.rstrip("/")
    parsed = PA.parsed_lines(lines, dictionary)
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    hourly = parsed.groupBy(hour_start(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(delay > F.lit(late_after_seconds)).alias("n_late"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, batch_id, f"{out}/hours")

    return _start(hourly, handle, checkpoint, available_now, "update")


def streaming_late_line_monitor(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines per arrival hour and how many of them were late, after all input."""
    out = output_dir or run_dir(spark, "stream-late")
    dictionary, _ = _dictionary(spark, T.table_path(data_dir, "op_codes"))
    lines = log_stream(spark, T.table_path(data_dir, "action_log"))
    late_line_stream(lines, dictionary, out, f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/hours", ["hour"])


# Labels from flags that come later ------------------------------------------------

# A line counts if it arrives within 5 days of its day's start, a flag within 45.
LINE_DAYS = 5
FLAG_DAYS = 45
# How far a server's clock may run ahead; rows dated further ahead count nowhere, so that none closes days too early.
CLOCK_DAYS = 30
LABELS_SCHEMA = "actor_id string, day date, flagged_at timestamp_ntz, batch_id bigint"


def flag_label_stream(lines: DataFrame, entries: DataFrame, dictionary: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Write each actor-day that has both a line and a flag to ``output_dir/labels``, whichever comes first.

    Both streams feed one aggregation: its state is one row per actor-day, however many lines a bot
    writes.  A day's state is dropped once both streams hold rows dated 75 days later; by
    then neither lines nor flags of that day count, so the streams' relative speed changes nothing.
    """
    out = output_dir.rstrip("/")

    def in_time(rows: DataFrame, arrived: str, days: int) -> DataFrame:
        age = F.date_diff(F.to_date(arrived), F.col("day"))
        closes = F.timestamp_seconds(F.unix_date(F.date_add("day", FLAG_DAYS)) * F.lit(86400))
        return rows.where((age < days) & (age >= -CLOCK_DAYS)).withColumn("closes", closes).withWatermark("closes", f"{FLAG_DAYS + CLOCK_DAYS} days")

    played = in_time(PA.parsed_lines(lines, dictionary), "received_at", LINE_DAYS)
    flagged = in_time(entries, "entered_at", FLAG_DAYS)
    both = played.select(*KEY, "closes", F.lit(True).alias("played"), F.lit(None).cast("timestamp_ntz").alias("entered_at")).unionByName(
        flagged.select(*KEY, "closes", F.lit(False).alias("played"), "entered_at"))
    days = both.groupBy(*KEY, "closes").agg(F.max("played").alias("played"), F.min("entered_at").alias("flagged_at"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.where("played AND flagged_at IS NOT NULL").select(*KEY, "flagged_at"), batch_id, f"{out}/labels")

    return _start(days, handle, checkpoint, available_now, "update")


def streaming_flag_labels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagged actor-days and when each was first flagged, from the running log and the running flagged list."""
    out = output_dir or run_dir(spark, "stream-labels")
    dictionary, _ = _dictionary(spark, T.table_path(data_dir, "op_codes"))
    lines = log_stream(spark, T.table_path(data_dir, "action_log"))
    entries = flag_stream(spark, T.table_path(data_dir, "flag_entries"))
    flag_label_stream(lines, entries, dictionary, out, f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/labels", KEY, LABELS_SCHEMA)
