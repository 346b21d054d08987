"""The physical plans have the shape a large cluster needs."""

import pytest

from botsight.plans import feature_reports as FR
from botsight.plans import log_reports as LR
from botsight.plans import score_reports as SR


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [LR.parse_action_log, LR.actor_days, FR.action_rates, FR.build_labelled_features,
                                FR.normalize_features, SR.threshold_curve, SR.score_metrics, LR.hourly_activity])
def test_no_python_and_no_single_partition_exchange(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_the_line_columns(spark, sf001):
    plan = _plan(LR.parse_action_log(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_two_level_aggregation_combines_before_each_shuffle(spark, sf001):
    plan = _plan(LR.actor_days(spark, sf001))
    assert plan.count("partial_count") >= 1
    assert "Exchange hashpartitioning(actor_id" in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(FR.top_actors_per_op(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
