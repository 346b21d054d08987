"""Calibrated scores against pooling adjacent violators one by one."""

import random
from bisect import bisect_left

import pytest

from botsight.plans import calibration as CB

SCORES = "score double, label double"


def fitted_by_hand(rows):
    """Scores and their flagged shares, pooled until none rises with the score."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        own = [label == 0.0 for s, label in rows if s == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] < blocks[-1][0] * blocks[-2][1]:
            flagged, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + flagged, blocks[-1][1] + n, blocks[-1][2] + scores]
    return [(s, flagged / n) for flagged, n, scores in blocks for s in scores]


def share_at(points, score):
    at = bisect_left(points, (score,))
    if at == len(points) or at == 0 or points[at][0] == score:
        return points[min(at, len(points) - 1)][1]
    (x, a), (y, b) = points[at - 1:at + 1]
    return a + (b - a) * (score - x) / (y - x)


def test_fitted_shares(spark):
    rng = random.Random(1)
    small = [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0)]
    large = [(round(s, 2), float(rng.random() < s)) for s in (rng.random() for _ in range(500))]
    for earlier in (small, large, [(0.5, 0.0)]):
        later = [(x / 40 - 0.2, 1.0) for x in range(60)]
        found = CB.calibrate(spark.createDataFrame(earlier, SCORES), spark.createDataFrame(later, SCORES)).collect()
        points = fitted_by_hand(earlier)
        for r in found:
            assert r["suspicion"] == pytest.approx(share_at(points, r["score"])), r


def test_a_later_run_is_calibrated_and_reported(spark, sf001, tmp_path):
    folder = sf001
    found = CB.calibrated_suspicion(spark, folder, str(tmp_path))
    rows = spark.read.parquet(f"{folder}/model_scores.parquet").where("score IS NOT NULL")
    first, last = sorted(r[0] for r in rows.select("run_id").distinct().collect())
    assert found.count() == rows.where(f"run_id = '{last}'").count() > 0
    report = spark.read.parquet(str(tmp_path / "reliability")).collect()
    assert sum(r["n"] for r in report) == found.count()
    off = sum(r["n"] * abs(r["mean_suspicion"] - r["flagged_share"]) for r in report) / found.count()
    assert off < 0.1
