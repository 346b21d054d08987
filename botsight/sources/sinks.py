"""Writers for the job's tables: metric reports, audits and the event store.

Reports and events are partitioned tables written with dynamic partition
overwrite, so rewriting a run or a day replaces only its own partitions.
Spark's commit protocol stages files and moves them on job commit, so a
stopped write never leaves partial partitions in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_metric_reports(reports: DataFrame, path: str) -> None:
    """One report per (model, run_id): rows (metric, value) under model=/run_id=."""
    write_partitioned(reports.select("metric", "value", "model", "run_id"), path, ["model", "run_id"])


REPORT_SCHEMA = "metric string, value double, model string, run_id string"


def read_metric_reports(spark: SparkSession, path: str) -> DataFrame:
    """Stored reports; the schema keeps run ids as text (they look like numbers)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select("run_id", "model", "metric", "value")


def write_curves(curves: DataFrame, path: str) -> None:
    """Threshold curves in their own table, partitioned like the reports."""
    write_partitioned(curves, path, ["model", "run_id"])


CURVE_SCHEMA = "run_id string, model string, threshold double, tp bigint, fp bigint, precision double, recall double, f1 double"


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """Stored threshold curves; without any, no rows."""
    return read_if_there(spark, path, CURVE_SCHEMA).select("run_id", "model", "threshold", "tp", "fp", "precision", "recall", "f1")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", num_files: int | None = None) -> None:
    """Replace a whole table.

    A sorted DataFrame keeps its order across the numbered part files.
    ``num_files`` merges partitions without a shuffle (contiguous ranges, so
    a sort order survives it too).
    """
    if num_files:
        df = df.coalesce(num_files)
    df.write.mode("overwrite").format(fmt).save(path)


def write_events_by_day(events: DataFrame, path: str) -> None:
    """Store events partitioned by day; rewriting a day replaces only that day."""
    write_partitioned(events, path, ["day"])


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or no rows when its path does not exist yet; any other error stops the job."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def upsert_by_day(changed: DataFrame, key: list[str], path: str) -> None:
    """Replace the rows of a day-partitioned table that have the keys of ``changed``.

    Only the days in ``changed`` are rewritten.  Running it again changes nothing.
    """
    spark = changed.sparkSession
    changed = changed.checkpoint(eager=True)
    days = [r["day"] for r in changed.select("day").distinct().collect()]
    if days:
        previous = read_if_there(spark, path, changed.schema).where(F.col("day").isin(days))
        kept = previous.join(changed.select(*key).distinct(), key, "left_anti").select(*changed.columns)
        # Materialise before overwriting the partitions it was read from.
        write_partitioned(kept.unionByName(changed).checkpoint(eager=True), path, ["day"])
