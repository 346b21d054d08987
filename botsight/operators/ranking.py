"""Exact global ranks without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a
single task.  Here the rows are range-partitioned and sorted instead; each
row's position is its offset within its sorted partition plus the sizes of
all earlier partitions.  The sorted rows are checkpointed to the shared
checkpoint folder first, so both passes see the same partitions even when
executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", parts: int | None = None) -> DataFrame:
    """Adds a 1-based ``rank`` following ``order``, which must be a total order; ``parts`` are sorted apart."""
    shared_dir(df.sparkSession)
    in_order = df.repartitionByRange(parts, *order).sortWithinPartitions(*order) if parts else df.orderBy(*order)
    ordered = (in_order
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                         F.min("_row").alias("_first_row"))
    # One row per partition: a small table, so an unpartitioned window is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first_row",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    rank = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + F.lit(1)
    return ranked.withColumn(rank_col, rank.cast("bigint")).drop("_part", "_row", "_first_row", "_offset")

