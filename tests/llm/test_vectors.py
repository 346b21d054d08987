import math

import numpy as np
import pytest

from botsight.llm import top_matches as tm
from botsight.llm import vector_duplicates as vd

ODD_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]


@pytest.mark.parametrize("shard_rows", [tm.SHARD_ROWS, 60])
def test_top_matches_equal_scoring_everything(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(tm, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(tm, "QUERY_ROWS", 10)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 4)).astype(float)  # small values make many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    given = spark.createDataFrame([*rows, *((400 + i, v) for i, v in enumerate(ODD_VECTORS)), (None, [1.0] * 4)], "vec_id long, vector array<double>")
    got = {}
    for r in tm.top_matches(given, given.where("vec_id % 20 = 0"), 7).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    others = {**dict(rows), 401: [0.0] * 4, 402: [0.0] * 4}
    for q in range(0, 300, 20):
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in others.items() if i != q)[:7]
        assert got.pop(q) == {k + 1: (i, -s) for k, (s, i) in enumerate(scored)}
    assert not got


def test_small_trees_find_the_best():
    points = np.random.default_rng(2).integers(-9, 9, (200, 3)).astype(float)
    tree = tm.KdTree(points, leaf_rows=4)
    for query in points[:30]:
        want = sorted((-int(s), i) for i, s in enumerate(points @ query))[:5]
        assert tree.best(query, tree.order, -1, 5, -math.inf) == [(-s, i) for s, i in want]


def near_groups(rng):
    """Vectors around common centres, at cosines on both sides of the threshold."""
    for centre in rng.normal(size=(60, 32)):
        for _ in range(rng.integers(1, 12)):
            yield (centre + rng.normal(size=32) * rng.choice([0.0, 0.05, 0.12])).tolist()


@pytest.mark.parametrize("block_rows", [vd.BLOCK_ROWS, 3])
def test_vector_links_against_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vd, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    vectors = list(near_groups(rng))
    labels = [None if i % 50 == 7 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900 + i, v, 0) for i, v in enumerate(ODD_VECTORS)]
    got = {r["vec_id"]: r for r in vd.vector_duplicates(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for a in labels] for b in labels])
    linked = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(linked, False)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum()
    for i in range(len(vectors)):
        assert got[i]["kept"] == (got[i]["component_id"] == i)
        if not linked[i].any():
            assert got[i]["component_id"] == i
    assert all(got[900 + i]["n_links"] == 0 and got[900 + i]["kept"] for i in range(len(odd)))


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vd.vector_duplicates(none).count() == 0
    none = none.withColumnRenamed("embedding", "vector")
    assert tm.top_matches(none, none, 5).count() == 0
