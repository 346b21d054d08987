"""Readers for the job's inputs, each with a fixed schema.

Fixed schemas skip inference and make a changed upstream file fail loudly
instead of silently shifting columns.  Parquet readers get column pruning and
predicate pushdown from Catalyst for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTION_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

OP_CODES_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("op_id", T.StringType()),
    T.StructField("actor_idx", T.IntegerType()),
    T.StructField("op_name", T.StringType()),
])

FLAGGED_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("actor_id", T.StringType()),
])

FLAG_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("actor_id", T.StringType()),
])

SAVED_FEATURES_SCHEMA = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("example_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines with their lineage columns (line_id, source, received_at)."""
    return spark.read.schema(ACTION_LOG_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines from plain text files, one row per line.

    Text files carry no ingest offset, so ``line_id`` and ``received_at`` are
    null and ``source`` is the file the line came from.
    """
    return (spark.read.text(path)
            .select(F.lit(None).cast("bigint").alias("line_id"),
                    F.input_file_name().alias("source"),
                    F.lit(None).cast("timestamp_ntz").alias("received_at"),
                    F.col("value").alias("line")))


def read_op_codes(spark: SparkSession, path: str) -> DataFrame:
    """The operation dictionary as stored: one row per dictionary line."""
    return spark.read.schema(OP_CODES_SCHEMA).parquet(path)


def read_op_codes_text(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``op,position`` text dictionary; extra fields are ignored.

    The file is read whole so line numbers follow the file order, which
    decides the entry in force when an op is listed twice.  Dictionaries are
    a few hundred lines, so one file per task is no burden.
    """
    lines = spark.read.text(path, wholetext=True)
    exploded = lines.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "text"))
    fields = F.split("text", ",")
    return (exploded.where(F.trim("text") != "")
            .select((F.col("pos") + 1).cast("int").alias("line_no"),
                    F.get(fields, 0).alias("op_id"),
                    F.trim(F.get(fields, 1)).try_cast("int").alias("actor_idx"),
                    F.lit(None).cast("string").alias("op_name")))


def read_flagged(spark: SparkSession, path: str) -> DataFrame:
    """The flagged list, ids exactly as typed by the reviewer (no trimming)."""
    return spark.read.schema(FLAGGED_SCHEMA).parquet(path)


def read_flag_entries(spark: SparkSession, path: str) -> DataFrame:
    """When each entry of the flagged list was made, ids exactly as typed."""
    return spark.read.schema(FLAG_ENTRIES_SCHEMA).parquet(path)


def read_flagged_text(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``yyyy-MM-dd,actor`` text flagged list, untrimmed."""
    return (spark.read.schema(T.StructType([T.StructField("day", T.StringType()),
                                            T.StructField("actor_id", T.StringType())]))
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("quote", "")
            .csv(path)
            .select(F.col("day").try_cast("date").alias("day"), "actor_id"))


def read_saved_features(spark: SparkSession, path: str) -> DataFrame:
    """Sparse feature vectors saved by an earlier run."""
    return spark.read.schema(SAVED_FEATURES_SCHEMA).parquet(path)


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Hold-out scores and predictions of earlier model runs."""
    return spark.read.schema(MODEL_SCORES_SCHEMA).parquet(path)


class InputError(ValueError):
    """An input table is missing or lacks a column the job needs."""


def require_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless the stored table has every column of ``schema`` with its type.

    Reading with a fixed schema turns a missing column into nulls, so the
    stored schema (from the file footers) is checked before a run starts.
    """
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    except Exception as exc:
        raise InputError(f"cannot read input table {path}: {exc}") from exc
    problems = [f"{f.name} ({f.dataType.simpleString()})" for f in schema.fields
                if f.name not in stored or stored[f.name] != f.dataType]
    if problems:
        raise InputError(f"input table {path} lacks or mistypes: {', '.join(problems)}")
