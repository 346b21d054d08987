import math

import pytest

from botsight.operators import features as FT
from botsight.operators import sessions as S
from botsight.plans.context import DetectionInputs
from fixtures import dictionary_frame, flagged_frame, log_frame


@pytest.fixture()
def ctx(spark):
    return DetectionInputs(spark, action_log=log_frame(spark), op_codes=dictionary_frame(spark),
                           flagged=flagged_frame(spark))


def test_session_funnel_matches_hand_worked_values(ctx):
    days = {(r["actor_id"], str(r["day"])): r for r in ctx.activity.collect()}
    assert (days[("p1", "2016-03-01")]["n_login"], days[("p1", "2016-03-01")]["n_logout"]) == (1, 1)
    assert days[("p1", "2016-03-01")]["online_seconds"] == 7200
    assert days[("p2", "2016-03-01")]["online_seconds"] == 5400
    assert not days[("p3", "2016-03-01")]["balanced"] and not days[("p3", "2016-03-02")]["balanced"]
    assert days[("p4", "2016-03-01")]["online_seconds"] == -22 * 3600
    assert days[("p5", "2016-03-01")]["balanced"] and days[("p5", "2016-03-01")]["online_seconds"] == 0
    kept = {r["actor_id"] for r in S.positive_days(ctx.activity).collect()}
    assert kept == {"p1", "p2"}


def test_features_rates_labels_and_normalised_vectors(ctx):
    rows = {r["actor_id"]: r for r in FT.normalize(ctx.features).collect()}
    p1, p2 = rows["p1"], rows["p2"]
    assert p1["label"] == 0.0 and p1["is_flagged"]
    assert p2["label"] == 1.0 and not p2["is_flagged"]
    assert p1["rates"] == pytest.approx([0.5, 0.5, 1.0, 0.5, 0.0])
    assert p2["rates"] == pytest.approx([4 / 3, 4 / 3, 0.0, 2 / 3, 0.0])
    assert p1["features"] == pytest.approx([0.377964, 0.377964, 0.755929, 0.377964, 0.0], abs=1e-6)
    assert p2["features"] == pytest.approx([2 / 3, 2 / 3, 0.0, 1 / 3, 0.0])


def test_rates_times_hours_give_event_counts(ctx):
    for r in ctx.labelled.collect():
        assert round(sum(r["rates"]) * r["online_hours"]) == r["n_events"]


def test_repeated_flags_change_nothing(spark, ctx):
    once = flagged_frame(spark, [("2016-03-01", "p1")])
    again = DetectionInputs(spark, action_log=log_frame(spark), op_codes=dictionary_frame(spark), flagged=once)
    assert sorted(map(tuple, ctx.features.collect())) == sorted(map(tuple, again.features.collect()))


def test_missing_flagged_day_fails_or_is_handled(spark):
    other_day = flagged_frame(spark, [("2016-03-05", "p1")])
    base = dict(action_log=log_frame(spark), op_codes=dictionary_frame(spark), flagged=other_day)
    with pytest.raises(Exception, match="flagged list has no entry"):
        DetectionInputs(spark, **base).features.collect()
    assert DetectionInputs(spark, on_missing_day="drop", **base).features.count() == 0
    normal = DetectionInputs(spark, on_missing_day="normal", **base).features.collect()
    assert {r["label"] for r in normal} == {1.0}


def test_zero_vector_stays_zero(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([3.0, 4.0],)], "rates array<double>")
    out = [r["features"] for r in FT.normalize(df).collect()]
    assert out[0] == [0.0, 0.0]
    assert out[1] == pytest.approx([0.6, 0.8])
    assert math.isclose(sum(x * x for x in out[1]), 1.0)


def test_hash_split_is_fixed_by_the_key(spark, ctx):
    first = {r["actor_id"]: r["split"] for r in FT.split_examples(ctx.features).collect()}
    shuffled = FT.split_examples(ctx.features.repartition(7)).collect()
    assert {r["actor_id"]: r["split"] for r in shuffled} == first


def test_results_do_not_depend_on_partitioning(spark):
    a = DetectionInputs(spark, action_log=log_frame(spark).repartition(5), op_codes=dictionary_frame(spark),
                        flagged=flagged_frame(spark)).features
    b = DetectionInputs(spark, action_log=log_frame(spark).coalesce(1), op_codes=dictionary_frame(spark),
                        flagged=flagged_frame(spark)).features
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
