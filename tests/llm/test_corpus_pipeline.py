"""The whole pipeline on a small corpus made up for the test."""

import random

from corpora import DOCUMENTS, edited, sentence
from pyspark.sql import functions as F

import corpus_pipeline
from botsight.llm.tables import stored

WORDS = {"en": "the of and a house river goes over under stone light".split(), "de": "der die und ein haus fluss geht über unter stein licht".split()}


def prose(rng, lang, n=60):
    return " ".join(rng.choices(WORDS[lang], k=n))


def corpus():
    rng = random.Random(2)
    texts = [(prose(rng, lang), lang) for lang in ("en", "de") for _ in range(40)]
    marked = [f"{prose(rng, 'en')} mail ann.lee@mail.example.com", f"{prose(rng, 'de')} ruf +1 (302) 555-8032 an"]
    copies = [texts[0], texts[0], (edited(rng, texts[50][0], 1), "de")]
    junk = [(sentence(rng, 60, "qxzjvkw"), None), ("дом стоит у реки и светит солнце над водой где плывут лодки " * 4, None), (None, "en"), ("", "de"), ("12 34", "en")]
    return texts, [(t, "en") for t in marked], copies, junk


def stages(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, "made-up", None if t is None else len(t)) for i, (t, lang) in enumerate(rows)], DOCUMENTS)
    out = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name.replace("_", "-"))
        out.append(docs)
    return out


def test_every_stage_takes_effect(spark):
    texts, marked, copies, junk = corpus()
    clean = len(texts) + len(marked)
    known, unique, masked, packed = stages(spark, texts + marked + copies + junk)
    assert {r["doc_id"] for r in known.collect()} == set(range(clean + len(copies)))
    assert {r["doc_id"] for r in unique.collect()} == set(range(clean))
    assert masked.columns == unique.columns
    found = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert [found[i] for i in range(len(texts))] == [t for t, _ in texts]
    assert found[len(texts)].endswith("mail [email]") and found[len(texts) + 1].endswith("ruf [phone] an")
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(clean))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_missing_labels_and_an_empty_table(spark):
    """Without a labelled document no language is known, and none is rejected."""
    texts, *_ = corpus()
    known, unique, *_ = stages(spark, [(t, None) for t, _ in texts])
    assert known.count() == unique.count() == len(texts)
    assert [s.count() for s in stages(spark, [])] == [0, 0, 0, 0]
