import random

from pyspark.sql import functions as F

from botsight.operators.ranking import global_rank


def test_global_rank_equals_a_full_sort(spark):
    rng = random.Random(7)
    # Many ties on the value, broken by the key, spread over several partitions.
    rows = [(f"a{rng.randrange(3000):05d}", k, float(rng.randrange(50))) for k in range(6000)]
    df = spark.createDataFrame(rows, "actor string, k int, v double").repartition(7)
    ranked = global_rank(df, [F.desc("v"), F.asc("actor"), F.asc("k")]).collect()
    got = {(r["actor"], r["k"]): r["rank"] for r in ranked}
    expected = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert got == {(a, k): i + 1 for i, (a, k, _) in enumerate(expected)}
