"""What was known at an earlier moment: lines received and flags entered by then.

The log is read once.  Its per-op totals are split by when their lines were
received, so the state at any moment is a sum over small totals, not a new scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import LOGIN_OP, LOGOUT_OP
from .sessions import actor_day_ops


def totals_by_receipt(lines: DataFrame, known: Column) -> DataFrame:
    """Per-op totals of each actor-day, split by ``known``: the first moment at which their lines count."""
    return actor_day_ops(lines.withColumn("known", known), "known")


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per actor-day and op again, from the parts chosen by the caller."""
    return totals.groupBy("actor_id", "day", "op_id").agg(
        F.sum("n").alias("n"), F.sum("seconds").alias("seconds"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def first_flags(entries: DataFrame) -> DataFrame:
    """(actor_id, day, flagged_at): when each flagged actor-day was first entered."""
    return entries.groupBy("actor_id", "day").agg(F.min("entered_at").alias("flagged_at"))


def stale_labels(lines: DataFrame, entries: DataFrame, exports: list[tuple]) -> DataFrame:
    """Actor-days that an export held as normal and that were flagged since.

    ``exports`` lists (run_id, time) in order of time, one a run.  An actor-day counts
    while it has as many logins as logouts and positive online time, both in the lines
    received before the export and in all lines.  Lines without ``received_at`` are in no export.
    """
    now = len(exports)
    # As text, since a Python time would pass through the local time zone.
    times = F.array(*[F.lit(str(at)) for _, at in exports]).cast("array<timestamp_ntz>")
    received = F.col("received_at")
    known = F.when(received.isNull(), now).otherwise(F.size(F.filter(times, lambda t: t <= received)))
    flags = first_flags(entries)
    totals = totals_by_receipt(lines.where(F.col("op_id").isin(LOGIN_OP, LOGOUT_OP)), known).join(flags, ["actor_id", "day"])
    sign = F.when(F.col("op_id") == LOGOUT_OP, 1).otherwise(-1)
    states = totals.withColumn("run", F.explode(F.sequence("known", F.lit(now)))).groupBy("actor_id", "day", "flagged_at", "run").agg(
        F.sum(sign * F.col("n")).alias("surplus"), F.sum(sign * F.col("seconds")).alias("online"))
    kept = states.where("surplus = 0 AND online > 0").groupBy("actor_id", "day", "flagged_at").agg(F.collect_set("run").alias("runs"))
    kept = kept.where(F.array_contains("runs", now)).withColumn("run", F.explode("runs"))
    runs = lines.sparkSession.createDataFrame([(i, *e) for i, e in enumerate(exports)], "run int, run_id string, exported_at timestamp_ntz")
    return kept.join(F.broadcast(runs), "run").where("flagged_at >= exported_at").select("run_id", "actor_id", "day", "flagged_at")
