"""Idempotent micro-batch writes for ``foreachBatch`` sinks.

A micro-batch may run again after a failure.  Each batch writes only its own
``batch_id`` partition with dynamic partition overwrite, so a replay replaces
what the earlier attempt wrote: every input row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import sinks


def write_batch(df: DataFrame, batch_id: int, path: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replay."""
    sinks.write_partitioned(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path,
                            [*extra_partitions, "batch_id"])


def latest_rows(spark: SparkSession, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """From a table of per-batch updates, each key's row of the highest batch; with a schema, none before the first."""
    updates = sinks.read_if_there(spark, path, schema) if schema else spark.read.parquet(path)
    values = [c for c in updates.columns if c not in (*key, "batch_id")]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
