"""Saved models, penalties and label checks on rows made up for the test."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from botsight.constants import LOGIN_OP, LOGOUT_OP
from botsight.operators import features as FT
from botsight.plans import suspects as SU

FIRST = dt.date(2016, 4, 1)
OPS = [LOGIN_OP, LOGOUT_OP, "1000001", "1000002"]


@pytest.fixture(scope="module")
def game(spark, tmp_path_factory):
    """Two weeks of play by 30 actors; every third one mostly repeats one action and is flagged."""
    rng, lines, flags = random.Random(3), [], []
    for day in range(14):
        date = FIRST + dt.timedelta(day)
        for actor in range(30):
            flagged = actor % 3 == 0
            actions = [LOGIN_OP, *rng.choices(OPS[2:], (1, 9) if flagged else (8, 3), k=12), LOGOUT_OP]
            for i, op in enumerate(actions):
                word = "LOGIN" if op in OPS[:2] else "PLAYER"
                lines.append((len(lines), "gs01", dt.datetime(2016, 5, 1), f"{date} 10:{i:02d}:00 {word}|[{op}]a{actor:02d}"))
            if flagged:
                flags.append((date, f"a{actor:02d}"))
    folder = str(tmp_path_factory.mktemp("game"))
    spark.createDataFrame(lines, "line_id long, source string, received_at timestamp_ntz, line string").write.parquet(f"{folder}/action_log.parquet")
    spark.createDataFrame([(i, op, 0, f"name {i}") for i, op in enumerate(OPS)], "line_no int, op_id string, actor_idx int, op_name string").write.parquet(f"{folder}/op_codes.parquet")
    spark.createDataFrame(flags, "day date, actor_id string").write.parquet(f"{folder}/flagged_players.parquet")
    return folder


def test_new_days_are_ranked_without_their_flags(spark, game, tmp_path):
    ranked = SU.rank_new_suspects(spark, game, str(tmp_path / "a")).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 7 * 30 + 1)) and min(r["day"] for r in ranked) == FIRST + dt.timedelta(7)
    assert all(r["is_flagged"] for r in ranked[:60]) and not any(r["is_flagged"] for r in ranked[80:])
    assert LogisticRegressionModel.load(str(tmp_path / "a/model")).numFeatures == len(OPS)
    fewer = str(tmp_path / "fewer")
    for name in ("action_log", "op_codes"):
        os.makedirs(fewer, exist_ok=True)
        os.symlink(f"{game}/{name}.parquet", f"{fewer}/{name}.parquet")
    flags = spark.read.parquet(f"{game}/flagged_players.parquet")
    flags.where(F.col("day") < F.lit(FIRST + dt.timedelta(7))).write.parquet(f"{fewer}/flagged_players.parquet")
    again = SU.rank_new_suspects(spark, fewer).orderBy("rank").collect()
    assert [(r["actor_id"], r["day"]) for r in again] == [(r["actor_id"], r["day"]) for r in ranked]
    assert [r["suspicion"] for r in again] == pytest.approx([r["suspicion"] for r in ranked]) and not any(r["is_flagged"] for r in again)


def test_contributions_add_up_to_the_suspicion(spark, game):
    rows = SU.explain_suspects(spark, game).collect()
    sums = {}
    for r in rows:
        sums.setdefault((r["actor_id"], r["day"]), []).append(r)
    assert len(sums) == 7 * 30
    for own in sums.values():
        assert own[0]["suspicion"] == pytest.approx(1 / (1 + math.exp(-sum(r["contribution"] for r in own))))
        own.sort(key=lambda r: r["place"])
        assert [r["contribution"] for r in own] == sorted((r["contribution"] for r in own), reverse=True)
    assert {r["op_name"] for r in rows} == {f"name {i}" for i in range(len(OPS))}


def test_penalties_are_compared_without_splitting_an_actor(spark, game, tmp_path):
    rows = SU.with_folds(spark.createDataFrame([(f"a{i % 50}",) for i in range(200)], "actor_id string"))
    assert rows.groupBy("actor_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    assert rows.select("fold").distinct().count() == SU.FOLDS
    found = SU.tune_penalties(spark, game, str(tmp_path / "tuned")).collect()
    assert len(found) == 8 and {r["n_folds"] for r in found} == {3} and all(r["mean_area_roc"] > 0.9 for r in found)
    for name in ("svm", "logistic"):
        own = [r for r in found if r["model"] == name]
        best = max(own, key=lambda r: (r["mean_area_roc"], -r["penalty"]))
        assert [r for r in own if r["is_best"]] == [best]
        assert os.path.isdir(tmp_path / "tuned" / name)


def test_one_label_only(spark):
    rows = spark.createDataFrame([(f"a{i}", 1.0, [1.0], i % 3) for i in range(9)], "actor_id string, label double, features array<double>, fold int")
    assert {(r["n_folds"], r["mean_area_roc"], r["is_best"]) for r in SU.compare_penalties(rows).collect()} == {(0, None, False)}


def test_wrong_labels_are_doubted_first(spark, game, monkeypatch):
    """The flags of one cheating actor are taken away, and an honest one is flagged."""
    attach = FT.attach_labels

    def wrong(days, flagged, *args, **kwargs):
        flagged = flagged.where("actor_id <> 'a03'").union(flagged.where("actor_id = 'a03'").select("day", F.lit("a04")))
        return attach(days, flagged, *args, **kwargs)

    monkeypatch.setattr(FT, "attach_labels", wrong)
    found = SU.doubtful_labels(spark, game).orderBy("rank").collect()
    assert len(found) == 14 * 30 and {r["actor_id"] for r in found[:15]} <= {"a03", "a04"}


def test_solvers_get_small_examples_in_two_parts(spark):
    examples = spark.range(300).select(F.col("id"), (F.col("id") % 2).cast("double").alias("label")).repartition(50)
    with SU.stored_for_fits(examples) as rows:
        assert rows.rdd.getNumPartitions() <= 2
        assert sorted(rows.collect()) == sorted(examples.collect())
