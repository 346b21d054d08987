import os
import random

import pytest
from corpora import DOCUMENTS, ODD_TEXTS, rows, sentence
from pyspark.sql import functions as F

from botsight.llm.language_id import drop_unidentified, identify_language, learn_languages
from botsight.llm.queries import document_languages

LETTERS = {"aa": "aeioubcd", "bb": "rstvwxyz", "cc": "éèaêlmnp"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    learned = [(i, sentence(rng, 80, LETTERS[lang]), lang, None, 0) for i, lang in enumerate(list(LETTERS) * 20)]
    return learn_languages(spark.createDataFrame([*learned, (90, None, "aa", None, 0), (91, "aeiou", None, None, 0)], DOCUMENTS))


def test_unseen_words_are_told_by_their_letter_groups(spark, model):
    rng = random.Random(2)
    texts = [(sentence(rng, 3, letters), lang) for lang, letters in LETTERS.items() for _ in range(20)]
    found = spark.createDataFrame(texts, "text string, lang string").select("lang", identify_language(F.col("text"), model, spark).alias("f"))
    right = [r["lang"] == r["f"]["lang"] for r in found.collect()]
    assert sum(right) >= 0.95 * len(right)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = spark.createDataFrame(rows([*ODD_TEXTS, "— … «»", "„é“"]), DOCUMENTS)
    found = {r["text"]: r["f"] for r in docs.select("text", identify_language(F.col("text"), model, spark).alias("f")).collect()}
    for text, f in found.items():
        assert (f["lang"] == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= f["score"] <= 1
    kept = {r["text"] for r in drop_unidentified(docs, model).collect()}
    assert None not in kept and "12 34" not in kept and "One two." in kept


def test_model_without_rows(spark):
    docs = spark.createDataFrame(rows(["a b"]), DOCUMENTS)
    none = learn_languages(docs.where("false"))
    assert docs.select(identify_language(F.col("text"), none, spark).getField("lang")).first()[0] == "und"


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    judged = document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang is not null and lang_pred <> 'und'")
    right, n = judged.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.95
