import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpora import DOCUMENTS, ODD_TEXTS, rows
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from botsight.llm import subwords as sw
from botsight.llm.text import mix

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattices():
    return sw.Lattices(sw.Pieces(VOCABULARY))


def all_segmentations(pieces, text):
    """Every way to write a word in known pieces, with its weight."""
    if not text:
        return {(): 1.0}
    out = {}
    for j in range(1, len(text) + 1):
        if text[:j] in pieces.known:
            i, log = pieces.known[text[:j]]
            out |= {(i, *rest): np.exp(log) * w for rest, w in all_segmentations(pieces, text[j:]).items()}
    return out


def samples(lattices, texts, k):
    """The (piece ids, log-probability, inclusion) of each text, in the order drawn."""
    text, log_prob, inclusion, pieces, ends = sw.sample_segmentations(lattices, pa.array(texts, pa.string()), mix(np.arange(len(texts), dtype=np.uint64)), k)
    found = [[] for _ in texts]
    for t, p, q, a, b in zip(text.tolist(), log_prob.tolist(), inclusion.tolist(), ends[:-1], ends[1:], strict=True):
        found[t].append((tuple(pieces[a:b].tolist()), p, q))
    return found


def test_samples_follow_the_lattice(lattices):
    """Shares of first samples, and of pairs, against listing every segmentation of a text."""
    words = [all_segmentations(lattices.pieces, " " + w) for w in ("abc", "the")]
    weights = {a + b: x * y for a, x in words[0].items() for b, y in words[1].items()}
    total = sum(weights.values())
    share = {s: w / total for s, w in weights.items()}
    n, first, both, inclusion = 6000, Counter(), Counter(), Counter()
    for found in samples(lattices, ["abc the"] * n, 2):
        a, b = (ids for ids, *_ in found)
        assert a != b
        first[a] += 1
        both[a, b] += 1
        for ids, log_prob, q in found:
            assert log_prob == pytest.approx(np.log(share[ids]), abs=1e-4)
            inclusion[ids] += 1 / q
    for s, p in share.items():
        assert abs(first[s] / n - p) < 0.03
    for (a, b), c in both.most_common(5):
        assert abs(c / n - share[a] * share[b] / (1 - share[a])) < 0.03
    # Weighting each sample by 1 / inclusion counts every segmentation once on average.
    for s in sorted(share, key=share.get)[-3:]:
        assert abs(inclusion[s] / n - 1) < 0.15


def test_all_segmentations_of_a_short_text(lattices):
    every = all_segmentations(lattices.pieces, "   the")
    found, none = samples(lattices, ["  the", ""], 1000)
    assert sorted(ids for ids, *_ in found) == sorted(every) and {q for *_, q in found} == {1.0}
    assert none == [((), 0.0, 1.0)]


def test_the_tokenizers_own_encoding_can_be_drawn(lattices):
    """Runs of spaces have pieces of their own."""
    text = "if x:\n        return  a\n\n  b"
    own = SentencePieceProcessor(model_file=VOCABULARY).encode(text)
    parts, _ = sw.parts_of(pa.array([text]))
    choices = [all_segmentations(lattices.pieces, part.decode()) or {(lattices.pieces.bytes[part],): 1.0} for part in parts.to_pylist()]
    at = 0
    for every in choices:
        at += next(len(ids) for ids in every if tuple(own[at:at + len(ids)]) == ids)
    assert at == len(own)


def test_forgotten_lattices_are_built_again(lattices, monkeypatch):
    texts = ["abc the", "  two   words", None, "other words\n"]
    whole = samples(lattices, texts, 4)
    monkeypatch.setattr(sw, "_MOST_WORD_BYTES", 0)
    assert samples(lattices, texts, 4) == whole


def test_decoding_restores_texts(spark):
    texts = [*ODD_TEXTS, "  two  spaces ", "梦ң\x00 ퟿😀 x▁y", "a\tb\r\n"]
    docs = spark.createDataFrame(rows(texts), DOCUMENTS)
    found = sw.sampled_segmentations(docs, VOCABULARY, 3).select("doc_id", "ids", "restored", sw.decoded(F.col("ids"), VOCABULARY).alias("text"))
    model = SentencePieceProcessor(model_file=VOCABULARY)
    ids = {}
    for r in found.collect():
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["restored"] and r["text"] == (texts[r["doc_id"]] or "") == model.decode(own)
        assert own not in ids.setdefault(r["doc_id"], [])
        ids[r["doc_id"]].append(own)
    assert set(ids) == set(range(len(texts)))
    again = sw.sampled_segmentations(docs.repartition(3), VOCABULARY, 3).collect()
    assert sorted((r["doc_id"], r["ids"]) for r in again) == sorted((i, np.array(x, "<u4").tobytes()) for i, own in ids.items() for x in own)
    assert sw.sampled_segmentations(docs.where("false"), VOCABULARY, 3).count() == 0
