import pytest
from pyspark.sql import functions as F

from botsight.operators import bayes as B
from botsight.operators import features as FT
from botsight.operators import models as M
from botsight.plans import model_reports as MR


@pytest.fixture()
def toy(spark):
    # Made-up two-class rows: class 1.0 leans on slot 0, class 0.0 on slot 2.
    rows = []
    for i in range(60):
        a, b, c = (3 + i % 4, 1, i % 2) if i % 3 else (i % 2, 1, 3 + i % 5)
        rows.append((float(i % 3 != 0), [float(a), float(b), float(c)]))
    return spark.createDataFrame(rows, "label double, features array<double>")


def test_spark_naive_bayes_matches_closed_form(toy):
    params = {(r["label"], r["feature_idx"]): r for r in B.bayes_parameters(toy, 3).collect()}
    model = M.fit("bayes", toy)
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    for (label, j), r in params.items():
        assert r["log_prior"] == pytest.approx(pi[int(label)], abs=1e-12)
        assert r["log_theta"] == pytest.approx(theta[int(label)][j], abs=1e-12)
    for label in (0.0, 1.0):
        assert sum(__import__("math").exp(params[(label, j)]["log_theta"]) for j in range(3)) == pytest.approx(1.0)


def test_bayes_sums_do_not_compute_the_features_again_for_each_slot(toy):
    normalized = FT.normalize(toy, "features", "unit")
    plan = B.bayes_parameters(normalized, 3, "unit")._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "transform" in line for line in plan.splitlines())


def test_bayes_margin_decides_prediction(toy):
    out = M.predict(M.fit("bayes", toy), toy, with_margin=True).collect()
    for r in out:
        assert r["prediction"] == (1.0 if r["margin"] > 0 else 0.0)


@pytest.mark.parametrize("name", ["svm", "logistic"])
def test_scoring_models_rank_the_toy_classes(toy, name):
    from botsight.operators import curves as CV
    scored = M.score(M.fit(name, toy), toy, name).withColumn("g", F.lit(1))
    assert CV.score_metrics(scored, ["g"]).first()["area_roc"] > 0.9


def test_model_comparison_meets_quality_floors(spark, sf001, scratch_dir):
    report = {(r["model"], r["metric"]): r["value"] for r in MR.compare_models(spark, sf001, scratch_dir).collect()}
    assert set(m for m, _ in report) == {"svm", "logistic", "tree", "forest", "bayes"}
    for model in ("svm", "logistic"):
        assert report[(model, "areaUnderROC")] >= 0.7
    for model in ("tree", "forest"):
        assert report[(model, "accuracy")] >= 0.85
    stored = spark.read.parquet(f"{scratch_dir}/class_balance")
    assert stored.count() >= 2


def test_test_rows_are_the_hash_split_test_side(spark, sf001):
    from botsight.plans import feature_reports as FR
    test_keys = {(r["actor_id"], r["day"]) for r in FR.split_examples(spark, sf001).where("split = 'test'").collect()}
    scored = {(r["actor_id"], r["day"]) for r in MR.tree_predictions(spark, sf001).collect()}
    assert scored == test_keys


def test_trained_curves_match_the_report_and_keep_other_runs(spark, sf001, scratch_dir):
    from botsight.plans import detection as DR
    from botsight.sources import sinks
    DR.trained_threshold_curves(spark, sf001, scratch_dir, "20200101000000")
    for _ in range(2):
        curves = DR.trained_threshold_curves(spark, sf001, scratch_dir, "20200102000000")
    rows = curves.orderBy("model", F.desc("threshold")).collect()
    assert {r["model"] for r in rows} == {"svm", "logistic"}
    assert len({(r["model"], r["threshold"]) for r in rows}) == len(rows)
    for a, b in zip(rows, rows[1:]):
        assert a["model"] != b["model"] or (a["tp"] <= b["tp"] and a["fp"] <= b["fp"])
    assert sinks.read_curves(spark, f"{scratch_dir}/curves").where("run_id = '20200101000000'").count() == len(rows)
