"""Reports on what actors did before, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..session import run_dir
from ..sources import sinks
from ..sources import tables as T
from .context import DetectionInputs


def behaviour_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each actor-day's mix of actions resembles the actor's earlier days; low values may mean a plugin or a new owner."""
    ctx = DetectionInputs(spark, data_dir)
    ctx.require_session_ops()
    return H.behaviour_changes(ctx.positive)


def last_activity_before_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each flagged actor last did before the flag was entered."""
    entries = T.read_flag_entries(spark, T.table_path(data_dir, "flag_entries"))
    return H.last_activity_before(entries, DetectionInputs(spark, data_dir).events)


def active_and_returning_actors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimated active and returning actors of the 1, 7 and 28 days up to each day, from stored daily sketches."""
    path = f"{(output_dir or run_dir(spark, 'actor-sketches')).rstrip('/')}/daily_actors"
    sinks.write_partitioned(H.daily_actor_sketches(DetectionInputs(spark, data_dir).events), path, ["day"])
    return H.active_and_returning(spark.read.schema("actors binary, day date").parquet(path))
