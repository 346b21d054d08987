import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpora import ODD_TEXTS, sentence

from botsight.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def texts_of_two_kinds(rng, n):
    """Texts that keep to the words of one of two lists, so that a word tells about the next."""
    lists = [[sentence(rng, 1, letters) for _ in range(150)] for letters in ("abcdef", "uvwxyz")]
    return [" ".join(rng.choices(lists[i % 2], k=60)) for i in range(n)]


@pytest.mark.parametrize("frequent_share", [lm.FREQUENT_SHARE, 0.01])
def test_scores_against_plain_counts(spark, monkeypatch, frequent_share):
    monkeypatch.setattr(lm, "FREQUENT_SHARE", frequent_share)
    monkeypatch.setattr(lm, "SLICE_TOKENS", 5000)
    texts = texts_of_two_kinds(random.Random(7), 420)
    held_out = [*texts[400:], "never seen words", *ODD_TEXTS]
    training = [*texts[:400], None, "ONE two"]
    docs = spark.createDataFrame(list(enumerate(held_out)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in lm.score_texts(docs, spark.createDataFrame([(t,) for t in training], "text string"), passes=3).collect()}
    counts = Counter(t for text in training for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(held_out):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert got[i]["base_score"] == pytest.approx(base, abs=1e-6) and got[i]["score"] < 0
    # Knowing which list the words come from saves about a bit a word.
    gain = [got[i]["score"] - got[i]["base_score"] for i in range(20)]
    assert np.mean(gain) > (5 if frequent_share < 0.001 else 0)


def test_probabilities_of_the_next_word_sum_to_one(spark):
    texts = texts_of_two_kinds(random.Random(7), 60)
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = Counter(t for text in texts for t in tokens(text))
    vocabulary = lm.learn_vocabulary(lm.count_tokens(training))
    frequent = [w for w, n in counts.items() if n >= vocabulary.least_frequent]
    assert len(frequent) == len(vocabulary.hashes) and sum(n + 0.5 for w, n in counts.items() if w not in frequent) + 0.5 == pytest.approx(vocabulary.rare_mass)
    weights = lm.train_weights(training, vocabulary, passes=2)
    words = [w for w in frequent if w]
    context = texts[0].split()[:2]
    other = texts[1].split()[:2]
    probability = {}
    for a, b in (context, other):
        # Every frequent word, the end of the text, and all rare words together can follow.
        column = pa.array([f"{a} {b} {w}" for w in [*words, "unseen"]] + [f"{a} {b}"])
        [(_, found, endings, of_text)] = lm._sequences(column)
        at = lm.find(vocabulary.hashes, found)
        logs = lm.log_probabilities(vocabulary, weights, at, lm._contexts(found, endings, at < 0, of_text))
        third = np.flatnonzero(np.diff(of_text, prepend=-1)) + 2
        probability[a] = np.exp(logs[third])
        assert probability[a].sum() == pytest.approx(1, abs=1e-4)
    # The context changes the odds of words that share their smallest class.
    smallest = vocabulary.leaves[lm.find(vocabulary.hashes, found)[third[:len(words)]]] >> lm.LEVEL_BITS
    one = smallest == np.bincount(smallest).argmax()
    shares = [p[:len(words)][one] / p[:len(words)][one].sum() for p in probability.values()]
    assert np.abs(shares[0] - shares[1]).max() > 0.01


def test_every_training_text_moves_the_weights_of_its_contexts(spark):
    rng = random.Random(3)
    texts = [" ".join([sentence(rng, 1, "abcdefghij") + str(i)] * 3) for i in range(9000)]
    training = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    vocabulary = lm.learn_vocabulary(lm.count_tokens(training))
    weights = lm.train_weights(training, vocabulary)
    for _, found, endings, of_text in lm._sequences(pa.array(texts)):
        at = lm.find(vocabulary.hashes, found)
        rows = lm._choices(vocabulary, at, lm._contexts(found, endings, at < 0, of_text), len(weights))[2]
        assert all(weights[feature].any(-1).all() for feature in rows)


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5)], "row long, text string, score string, `given0` int")
    found = lm.score_texts(docs, docs)
    assert found.columns == ["row", "given0", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert found.select("row", "given0", "n_tokens").collect() == [(1, 5, 3)]


def test_gradients_are_summed_by_row():
    rng = np.random.default_rng(5)
    rows, values = [rng.integers(0, 400, n) ** 2 for n in (50, 20, 20)], rng.normal(size=(50, 3))
    touched, sums = lm._sums_by_row(rows, values)
    assert touched.tolist() == sorted(set(np.concatenate(rows).tolist()))
    for row, total in zip(touched, sums, strict=True):
        assert np.allclose(total, sum(values[:len(feature)][feature == row].sum(0) for feature in rows))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm.score_texts(docs.where("false"), docs).count() == 0
    assert {r["base_score"] for r in lm.score_texts(docs, none).collect()} == {0.0}
