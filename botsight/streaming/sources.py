"""Streaming reads of the raw log and of the flagged list."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.tables import ACTION_LOG_SCHEMA, FLAG_ENTRIES_SCHEMA


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Raw log lines as a stream."""
    return _file_stream(spark, path, ACTION_LOG_SCHEMA, max_files_per_trigger)


def flag_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Entries of the flagged list as a stream."""
    return _file_stream(spark, path, FLAG_ENTRIES_SCHEMA, max_files_per_trigger)


def _file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    """Rows as a stream from a folder of parquet files (or one file).

    New files are picked up in arrival order; ``max_files_per_trigger``
    bounds each micro-batch.  A single file is read through a glob with its
    folder as base path, since a file stream needs a directory.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)
