"""Reports that compare ways of playing with flagged ones, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as FT
from ..operators import lookalikes as L
from ..operators import sequences as SQ
from .context import DetectionInputs
from .model_reports import KEY, materialized


def flagged_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unflagged actor-days with nearly the same mix of actions as a flagged one, which reviewers may have missed."""
    ctx = DetectionInputs(spark, data_dir)
    with materialized(FT.normalize(ctx.features).select(*KEY, "is_flagged", "features")) as rows:
        return L.flagged_lookalikes(rows, ctx.n_ops).checkpoint()


def flagged_action_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two to four actions typical of flagged play sessions, such as the fixed routines of plugins."""
    ctx = DetectionInputs(spark, data_dir)
    return SQ.typical_sequences(SQ.placed_events(ctx.parsed, SQ.tasks_for(ctx.action_log.count())), ctx.flagged)
