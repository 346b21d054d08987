import re

import numpy as np
import pyarrow as pa
from corpora import DOCUMENTS, ODD_TEXTS, assert_matches_sql, rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from botsight.llm import fill_in_middle as fm
from botsight.llm import queries
from botsight.llm.corpus_sql import INFILLING_SQL

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abZ 1\né梦😀<>")), min_size=1, max_size=5))
def test_units_are_those_of_the_pattern(texts):
    found = [w.tolist() for w in fm.unit_widths(pa.array(texts, pa.string()))]
    assert found == [[len(u) for u in UNIT.findall(t)] for t in texts]


def test_every_rank_is_reached():
    rng = np.random.default_rng(1)
    for size in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = rng.integers(1, 9, size)
        lanes = fm.UnitLanes(widths)
        assert [lanes.code_points_before(k) for k in range(size + 1)] == [0, *np.cumsum(widths).tolist()]


def test_texts_are_restored(spark):
    texts = [*ODD_TEXTS, "has <P> in it", "<M>", "<S", "a<", "><M", "P>S>M>", "梦 😀x é\r\n", *(f"word{i} <{'P' * (i % 3)} and, more;\n" * (i % 5) for i in range(200))]
    docs = spark.createDataFrame(rows(texts), DOCUMENTS)
    cut = fm.fill_in_middle(docs)
    found = cut.withColumn("restored", fm.original_text(F.col("output"), F.col("form"))).collect()
    assert [r["restored"] for r in sorted(found, key=lambda r: r["doc_id"])] == [t or "" for t in texts]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    digests = cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(fm.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
    assert_matches_sql(digests, INFILLING_SQL, docs)


def test_odd_rows(spark):
    """Missing ids and repeated rows draw alike; other columns do not matter."""
    docs = spark.createDataFrame([(None, "one two three"), (None, "one two three"), (5, None)], "doc_id long, text string").withColumn("form", F.lit("x"))
    a, b, c = fm.fill_in_middle(docs.coalesce(1)).collect()
    assert a == b and c["form"] == "plain" and c["n"] == 0 and c["output"] == ""
    assert fm.fill_in_middle(docs.where("false")).count() == 0


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert_matches_sql(queries.document_infilling(spark, sf001), INFILLING_SQL, docs)
