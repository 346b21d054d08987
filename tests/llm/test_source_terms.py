import random

import pyarrow as pa
from corpora import DOCUMENTS, ODD_TEXTS, assert_matches_sql, rows, sentence
from pyspark.sql import functions as F

from botsight.llm import queries
from botsight.llm import source_terms as st
from botsight.llm.corpus_sql import SOURCE_DIVERGENCE_SQL


def corpus(spark, sources=9):
    """Sources of very different sizes, terms just below and above the limit, missing values, and a language too small for any term."""
    rng = random.Random(5)
    texts = [(f"{sentence(rng, 40, 'abc' if i % 3 else 'abÉ')} {'Rare' * (i < 29)} {'enough' * (i < 30)}", "en", f"s{int(rng.random() ** 3 * sources)}") for i in range(500)]
    texts += [(t, None, None) for t in ODD_TEXTS * 6] + [("only a few documents", "fr", f"s{i % 2}") for i in range(8)]
    texts += [(None, "en", "silent"), ("12 34", "en", ""), ("梦 梦", "en", None)]
    return spark.createDataFrame([(i, text, lang, source, 0) for i, (text, lang, source) in enumerate(texts)], DOCUMENTS)


def test_small_corpus(spark):
    docs = corpus(spark)
    found = st.source_divergence(docs)
    assert_matches_sql(found, SOURCE_DIVERGENCE_SQL, docs)
    few = [tuple(r) for r in found.where("lang = 'fr'").orderBy("source").collect()]
    assert few == [("fr", "s0", "pair", "s1", 0, 1), ("fr", "s1", "pair", "s0", 0, 1)]


def test_blocks_of_sources_and_terms(spark):
    """Pairs of sources in different blocks, and terms in different parts, add up to the same."""
    docs = corpus(spark)
    assert_matches_sql(st.source_divergence(docs, blocks=st.Blocks(terms=20, sources=4)), SOURCE_DIVERGENCE_SQL, docs)


def test_texts_counted_in_parts(spark, monkeypatch):
    """A task that counts a few bytes of text at a time gives the same counts in more rows."""
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en", "fr"], "source": ["a", "b", "a"], "text": ["One one É", "one2two", None]})
    whole = {("en", "a", "one", 2, 1), ("en", "a", "É", 1, 1), ("en", "b", "one", 1, 1), ("en", "b", "two", 1, 1)}
    for size in (1, 1000):
        monkeypatch.setattr(st, "_COUNTED_BYTES", size)
        assert {tuple(row.values()) for part in st._count_batches([batch]) for row in part.to_pylist()} == whole


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame(rows(["a b"]), DOCUMENTS).withColumns({"term": F.lit(1), "n": F.lit(2)})
    assert st.source_divergence(docs.where("false")).count() == 0
    assert st.source_divergence(docs).count() == 0


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert_matches_sql(queries.source_term_divergence(spark, sf001), SOURCE_DIVERGENCE_SQL, docs)
