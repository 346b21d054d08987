"""The table behind incremental feature builds: every actor-day seen, and whether it qualifies now.

An actor-day that stops qualifying stays as a row that says so, so that a
rewritten day is never left without rows, which would keep its old ones.
Labels are joined when the table is read, since the flagged list can change
without any new event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import sinks
from . import features as FT

KEY = ["actor_id", "day"]
SCHEMA = "actor_id string, day date, online_hours double, rates array<double>, qualifies boolean"


def update(touched: DataFrame, rated: DataFrame, path: str) -> None:
    """Store the current state of the ``touched`` actor-days; ``rated`` has those that qualify."""
    rated = rated.select(*KEY, "online_hours", "rates", F.lit(True).alias("qualifies"))
    rows = touched.select(*KEY).distinct().join(rated, KEY, "left")
    sinks.upsert_by_day(rows.withColumn("qualifies", F.coalesce("qualifies", F.lit(False))), KEY, path)


def features(spark: SparkSession, path: str, flagged: DataFrame, on_missing_day: str = "error") -> DataFrame:
    """The qualifying actor-days, labelled by the flagged list as it is now."""
    current = sinks.read_if_there(spark, path, SCHEMA).where("qualifies").drop("qualifies")
    return FT.attach_labels(current, flagged, on_missing_day)
