"""Parsing raw log lines into events, and setting aside the lines that fail.

One pass classifies every line: it either yields an event
``(line_id, actor_id, day, ts, op_id)`` or gets the first reason it fails.
Events and quarantined lines come from the same classified frame, so the two
are disjoint and together cover the input.  The dictionary join is a
join with a local table of a few hundred rows, which Spark broadcasts, so
parsing is a narrow, pipelined stage over the log with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import LOG_YEAR
from ..functions import parsing as P

# Quarantine reasons, in the order the checks are made.
REASONS = (
    "no_timestamp",
    "wrong_year",
    "impossible_time",
    "no_marker",
    "unknown_op",
    "missing_actor",
    "empty_actor",
)

EVENT_COLUMNS = ("line_id", "actor_id", "day", "ts", "op_id")


def classify_lines(lines: DataFrame, dictionary: DataFrame, year: int | None = LOG_YEAR) -> DataFrame:
    """Every input line with its parsed fields and ``reason`` (null when it parses).

    ``lines`` needs a ``line`` column; other columns (line_id, source,
    received_at) are carried through.  ``dictionary`` is the output of
    ``load_op_dictionary``.  ``year=None`` accepts any year.
    """
    line = F.col("line")
    located = lines.select("*", P.marked_text(line).alias("_marked"))
    fields = located.select(
        *lines.columns,
        P.timestamp_text(line).alias("_ts_text"),
        P.op_code(F.col("_marked")).alias("op_id"),
        P.argument_text(F.col("_marked")).alias("_args"),
    )
    positions = dictionary.select("op_id", F.col("actor_idx").alias("_actor_idx"))
    joined = fields.join(positions, "op_id", "left")
    raw_actor = P.argument_field(F.col("_args"), F.col("_actor_idx"))
    staged = joined.select(
        "*",
        P.parse_timestamp(F.col("_ts_text")).alias("ts"),
        raw_actor.alias("_raw_actor"),
    ).withColumn("actor_id", P.trim_edge_controls(F.col("_raw_actor")))
    year_ok = F.lit(True) if year is None else (F.substring("_ts_text", 1, 4) == F.lit(f"{year:04d}"))
    reason = (
        F.when(F.col("_ts_text").isNull(), F.lit("no_timestamp"))
        .when(~year_ok, F.lit("wrong_year"))
        .when(F.col("ts").isNull(), F.lit("impossible_time"))
        .when(F.col("op_id").isNull(), F.lit("no_marker"))
        .when(F.col("_actor_idx").isNull(), F.lit("unknown_op"))
        .when(F.col("_raw_actor").isNull(), F.lit("missing_actor"))
        .when(F.col("actor_id") == F.lit(""), F.lit("empty_actor"))
    )
    return (staged.withColumn("reason", reason)
            .withColumn("day", F.to_date("ts"))
            .drop("_ts_text", "_args", "_actor_idx", "_raw_actor"))


# Reasons that ``strict`` parsing treats as broken input rather than noise.
STRICT_REASONS = ("missing_actor", "empty_actor")


def parsed_lines(lines: DataFrame, dictionary: DataFrame, year: int | None = LOG_YEAR, strict: bool = False) -> DataFrame:
    """Lines that parse, keeping the event columns and every input column.

    With ``strict=True`` a line whose op is known but whose actor field is
    missing or empty fails the job instead of being dropped.
    """
    classified = classify_lines(lines, dictionary, year)
    if strict:
        bad = F.col("reason").isin(*STRICT_REASONS)
        message = F.concat(F.lit("malformed log line ("), F.col("reason"), F.lit("): "), F.col("line"))
        classified = classified.where(F.coalesce(F.when(bad, F.raise_error(message)).cast("boolean"), F.lit(True)))
    return classified.where(F.col("reason").isNull()).drop("reason")


def parse_action_log(lines: DataFrame, dictionary: DataFrame, year: int | None = LOG_YEAR, strict: bool = False) -> DataFrame:
    """One event per parsing line: ``line_id, actor_id, day, ts, op_id``.

    Repeated lines give repeated events; each keeps its own ``line_id``.
    """
    return parsed_lines(lines, dictionary, year, strict).select(*EVENT_COLUMNS)


def quarantine_bad_lines(lines: DataFrame, dictionary: DataFrame, year: int | None = LOG_YEAR) -> DataFrame:
    """Lines that do not parse, with the first failing check as ``reason``."""
    classified = classify_lines(lines, dictionary, year)
    return (classified.where(F.col("reason").isNotNull())
            .select("line_id", "source", "reason", "line"))

