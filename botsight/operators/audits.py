"""Data-quality audits of the log and the flagged list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import hour_start, seconds_between

# Unicode White_Space: tab..carriage return, next line, and every separator.
UNICODE_EDGE_SPACE_PATTERN = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"

KEY = ["actor_id", "day"]


def flagged_coverage(flagged: DataFrame, activity: DataFrame) -> DataFrame:
    """Per flagged day: distinct flagged actors, those active that day, those labelled."""
    pairs = flagged.select("day", "actor_id").distinct()
    seen = activity.select(*KEY, F.lit(True).alias("_active"),
                           (F.col("balanced") & (F.col("online_seconds") > 0)).alias("_kept"))
    joined = pairs.join(seen, KEY, "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_flagged"),
        F.count_if(F.col("_active").isNotNull()).alias("n_active"),
        F.count_if(F.coalesce(F.col("_kept"), F.lit(False))).alias("n_labelled"),
    )


def whitespace_mismatched_flags(flagged: DataFrame, activity: DataFrame) -> DataFrame:
    """Flags that match a logged actor of that day only after trimming white space."""
    pairs = flagged.select("day", "actor_id").distinct()
    logged = activity.select(*KEY, (F.col("balanced") & (F.col("online_seconds") > 0)).alias("kept"))
    unmatched = pairs.join(logged.select(*KEY), KEY, "left_anti")
    trimmed = unmatched.withColumn("_trimmed", F.regexp_replace("actor_id", UNICODE_EDGE_SPACE_PATTERN, ""))
    candidates = logged.select("day", F.col("actor_id").alias("matched_actor"), "kept")
    return (trimmed.join(candidates, (trimmed["day"] == candidates["day"])
                         & (trimmed["_trimmed"] == candidates["matched_actor"]), "inner")
            .select(trimmed["day"], "actor_id", "matched_actor", "kept"))


def flagged_unknown_actors(flagged: DataFrame, events: DataFrame) -> DataFrame:
    """Flagged actor ids that never occur in the parsed log, with their flagged days."""
    logged = events.select("actor_id").distinct()
    unknown = flagged.join(logged, "actor_id", "left_anti")
    return unknown.groupBy("actor_id").agg(
        F.countDistinct("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def irregular_actor_ids(events: DataFrame) -> DataFrame:
    """Parsed actor ids holding anything but ASCII digits."""
    odd = events.where(F.col("actor_id").rlike("[^0-9]"))
    return odd.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("day").alias("n_days"),
    ).withColumn("n_chars", F.char_length("actor_id").cast("int"))


def duplicate_lines(action_log: DataFrame) -> DataFrame:
    """Line texts delivered more than once, byte-exact."""
    return action_log.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    ).where(F.col("n_copies") > 1)


def first_copies(action_log: DataFrame) -> DataFrame:
    """The log with each byte-identical line text kept once, at its smallest line_id."""
    firsts = action_log.groupBy("line").agg(F.min("line_id").alias("line_id"))
    return action_log.join(firsts, ["line", "line_id"], "left_semi")


def parse_quality_by_source(classified: DataFrame) -> DataFrame:
    """Lines per (source, reason), reason 'ok' for parsed lines."""
    return classified.groupBy("source", F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def unknown_op_codes(quarantine: DataFrame) -> DataFrame:
    """Op codes of lines rejected as unknown, with line and source counts."""
    unknown = quarantine.where(F.col("reason") == "unknown_op").withColumn(
        "op_id", F.regexp_extract("line", r"(?:PLAYER|LOGIN)\|\[([0-9]{7})\]", 1))
    return unknown.groupBy("op_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.countDistinct("source").alias("n_sources"))


def with_delay(parsed: DataFrame) -> DataFrame:
    """Adds ``delay`` = received_at - ts in (fractional) seconds."""
    return parsed.withColumn("delay", seconds_between(F.col("ts"), F.col("received_at")))


def late_arrivals(parsed: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per event day: events, those received more than an hour late, largest delay."""
    delayed = with_delay(parsed)
    return delayed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("delay") > F.lit(late_after_seconds)).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def late_lines_by_arrival_hour(parsed: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per hour of arrival: parsed lines and those more than an hour late."""
    delayed = with_delay(parsed)
    return delayed.groupBy(hour_start(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("delay") > F.lit(late_after_seconds)).alias("n_late"),
    )
