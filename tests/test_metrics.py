import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from botsight.operators import classification as C
from botsight.operators import curves as CV

# (score, label) rows and their hand-worked curve.
SCORES = [(0.9, 1.0), (0.9, 0.0), (0.7, 1.0), (0.4, 1.0), (0.2, 0.0)]
CURVE = {0.9: (1, 1, 0.5, 1 / 3, 0.4), 0.7: (2, 1, 2 / 3, 2 / 3, 2 / 3),
         0.4: (3, 1, 0.75, 1.0, 6 / 7), 0.2: (3, 2, 0.6, 1.0, 0.75)}
# (prediction, label) rows.
PREDICTIONS = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 2


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([("m", s, l) for s, l in SCORES], "model string, score double, label double")


def test_threshold_curve_matches_hand_worked_table(scored):
    rows = {r["threshold"]: r for r in CV.threshold_curve(scored, ["model"]).collect()}
    assert set(rows) == set(CURVE)
    for t, (tp, fp, p, r, f1) in CURVE.items():
        got = rows[t]
        assert (got["tp"], got["fp"]) == (tp, fp)
        assert got["precision"] == pytest.approx(p) and got["recall"] == pytest.approx(r)
        assert got["f1"] == pytest.approx(f1)


def test_areas_match_hand_worked_values_and_spark_evaluator(spark, scored):
    row = CV.score_metrics(scored, ["model"]).first()
    assert row["area_roc"] == pytest.approx(0.583333, abs=1e-6)
    assert row["area_pr"] == pytest.approx(0.597222, abs=1e-6)
    assert row["area_pr_start_one"] == pytest.approx(0.680556, abs=1e-6)
    raw = scored.withColumn("raw", array_to_vector(F.array(-F.col("score"), F.col("score"))))
    for metric, key in (("areaUnderROC", "area_roc"), ("areaUnderPR", "area_pr")):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName=metric, numBins=0)
        assert evaluator.evaluate(raw) == pytest.approx(row[key], abs=1e-9)


def test_areas_are_null_with_one_class(spark):
    one = spark.createDataFrame([("m", 0.3, 1.0), ("m", 0.6, 1.0)], "model string, score double, label double")
    row = CV.score_metrics(one, ["model"]).first()
    assert row["area_roc"] is None and row["area_pr"] is None


def test_many_buckets_give_the_exact_curve(spark):
    rows = [("m", float(i % 97) / 97, float((i * 7) % 3 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "model string, score double, label double")
    one = {r["threshold"]: (r["tp"], r["fp"]) for r in CV.threshold_curve(df, ["model"], n_buckets=1).collect()}
    many = {r["threshold"]: (r["tp"], r["fp"]) for r in CV.threshold_curve(df, ["model"], n_buckets=16).collect()}
    assert one == many
    exact = CV.score_metrics(df, ["model"]).first()
    binned = CV.binned_score_metrics(df, ["model"], n_bins=20).first()
    assert abs(binned["area_roc"] - exact["area_roc"]) < 0.01
    assert abs(binned["area_pr"] - exact["area_pr"]) < 0.01


def test_negated_scores_keep_roc_area(scored):
    plain = CV.score_metrics(scored, ["model"]).first()["area_roc"]
    flagged = CV.score_metrics(scored, ["model"], positive_label=0.0, negate=True).first()["area_roc"]
    assert flagged == pytest.approx(plain)


def test_prediction_metrics_for_both_positive_classes(spark):
    df = spark.createDataFrame([("m", p, l) for p, l in PREDICTIONS], "model string, prediction double, label double")
    normal = C.prediction_metrics(df, ["model"]).first()
    assert (normal["accuracy"], normal["precision"], normal["recall"]) == pytest.approx((0.625, 0.75, 0.6))
    assert normal["f1"] == pytest.approx(2 / 3)
    flagged = C.prediction_metrics(df, ["model"], positive_label=0.0).first()
    assert (flagged["precision"], flagged["recall"], flagged["f1"]) == pytest.approx((0.5, 2 / 3, 4 / 7))
    counts = C.confusion_counts(df, ["model"]).first()
    assert (counts["tp"], counts["fp"], counts["fn"], counts["tn"]) == (3, 1, 2, 2)


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([("m", 0.0, 1.0), ("m", 0.0, 0.0)], "model string, prediction double, label double")
    row = C.prediction_metrics(df, ["model"]).first()
    assert row["recall"] == 0.0 and row["precision"] is None and row["f1"] is None


def _python_areas(rows):
    """ROC and PR trapezoid areas by a direct sweep over distinct scores, highest first."""
    P = sum(1 for _, l in rows if l == 1.0)
    N = len(rows) - P
    tp = fp = 0
    points = []
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp += sum(1 for s, l in rows if s == t and l == 1.0)
        fp += sum(1 for s, l in rows if s == t and l == 0.0)
        points.append((tp, fp))
    roc = pr = 0.0
    prev_tp = prev_fp = 0
    prev_precision = points[0][0] / sum(points[0])
    for tp, fp in points:
        roc += (fp - prev_fp) / N * (tp / P + prev_tp / P) / 2
        precision = tp / (tp + fp)
        pr += (tp - prev_tp) / P * (precision + prev_precision) / 2
        prev_tp, prev_fp, prev_precision = tp, fp, precision
    return roc, pr


def test_bucketed_areas_equal_a_direct_sweep_for_many_groups(spark):
    import random
    rng = random.Random(3)
    data = {g: [(round(rng.random(), 2), float(rng.random() < 0.6)) for _ in range(400 + 50 * i)]
            for i, g in enumerate(["a", "b", "c"])}
    df = spark.createDataFrame([(g, s, l) for g, rows in data.items() for s, l in rows],
                               "model string, score double, label double")
    got = {r["model"]: r for r in CV.score_metrics(df, ["model"], n_buckets=8).collect()}
    for g, rows in data.items():
        roc, pr = _python_areas(rows)
        assert got[g]["area_roc"] == pytest.approx(roc, abs=1e-12)
        assert got[g]["area_pr"] == pytest.approx(pr, abs=1e-12)
        assert got[g]["n"] == len(rows)
