"""The detection job end to end: raw files to feature export and model reports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources import tables as T
from .context import DetectionInputs
from .feature_reports import export_features
from .model_reports import KEY, examples_from_features, hold_out_scores, materialized, run_comparison, store_curves


def new_run_id() -> str:
    """A run id from the start time, ``yyyyMMddHHmmss``."""
    return time.strftime("%Y%m%d%H%M%S")


def run_detection(ctx: DetectionInputs, output_dir: str, run_id: str) -> DataFrame:
    """Build and export features, then train, evaluate and store reports for ``run_id``.

    Layout under ``output_dir``: ``features/<run_id>/{table,libsvm}``,
    ``class_balance/run_id=...``, and ``curves`` and ``reports`` by model and run.  Every
    write replaces only what belongs to ``run_id`` and is committed whole by
    Spark's commit protocol, so a restart with the same ``run_id`` after a stop
    at any point yields the same export and exactly one report per model,
    while other runs' reports stay untouched.
    """
    ctx.validate()
    out = output_dir.rstrip("/")
    stored = export_features(ctx, f"{out}/features/{run_id}")
    with materialized(examples_from_features(stored)) as examples:
        report = run_comparison(examples, out, run_id, KEY)
    return report.select("run_id", "model", "metric", "value")


def detection_run(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Entry point of the job; returns the metric report as written for the run."""
    ctx = DetectionInputs(spark, data_dir)
    return run_detection(ctx, output_dir or run_dir(spark, "detection"), run_id or new_run_id())


def detection_run_from_text(spark: SparkSession, log_path: str, op_codes_path: str, flagged_path: str,
                            output_dir: str, run_id: str | None = None) -> DataFrame:
    """The job on text files; the written report, and the class counts of both sides of the split.

    The counts have model ``split`` and metrics such as ``train_flagged``.
    """
    run_id = run_id or new_run_id()
    ctx = DetectionInputs(spark, action_log=T.read_log_text(spark, log_path), op_codes=T.read_op_codes_text(spark, op_codes_path),
                          flagged=T.read_flagged_text(spark, flagged_path))
    report = run_detection(ctx, output_dir, run_id)
    examples = examples_from_features(spark.read.parquet(f"{output_dir.rstrip('/')}/features/{run_id}/table"))
    sides = [(side, name) for side in ("train", "test") for name in ("flagged", "normal")]
    counts = examples.agg(*[F.count_if((F.col("split") == side) & (F.col("is_flagged") == (name == "flagged"))).cast("double").alias(f"{side}_{name}")
                            for side, name in sides])
    balance = counts.unpivot([], [f"{side}_{name}" for side, name in sides], "metric", "value")
    return report.unionByName(balance.select(F.lit(run_id).alias("run_id"), F.lit("split").alias("model"), "metric", "value"))


def trained_threshold_curves(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             run_id: str | None = None) -> DataFrame:
    """Train the scoring models and store precision, recall and F1 at each of their test scores."""
    ctx = DetectionInputs(spark, data_dir)
    with materialized(examples_from_features(ctx.features)) as examples:
        return store_curves(hold_out_scores(examples, KEY), output_dir or run_dir(spark, "curves"), run_id or new_run_id())
