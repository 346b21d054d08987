import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from corpora import DOCUMENTS, ODD_TEXTS, rows, sentence
from hypothesis import given, settings
from hypothesis import strategies as st

from botsight.llm.packing import WordTokenizer, pack, plan_sequences, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@given(st.lists(st.integers(1, 30), max_size=120))
@settings(max_examples=60, deadline=None)
def test_plan_opens_as_many_sequences_as_placing_one_by_one(lengths):
    plan = plan_sequences(Counter(lengths), 30)
    opened = {first + k // each for length, rank, first, _, each in plan.tolist()
              for k in range(min([r for n, r, *_ in plan.tolist() if n == length and r > rank], default=Counter(lengths)[length]) - rank)}
    assert len(opened) == best_fit_decreasing(lengths, 30)


def test_runs_of_words_give_each_word_its_own_ids():
    """Words are tokenised many at a time, also beside one that holds the mark set between them."""
    ours = WordTokenizer(TOKENIZER)
    for extra in ([], ["||", "|"]):
        words = [f"word{i}" for i in range(150)] + ["É", "\u00a0", *extra]
        ids, lengths = ours._ids_of(words)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [ours.tokenizer.encode(w, add_special_tokens=False).ids for w in words]


@given(st.lists(st.text(st.one_of(st.sampled_from(" \n'aBst.,!1é»́ ßİ<|>"), st.characters(exclude_categories=["Cs"])), max_size=25), max_size=8))
@settings(max_examples=150, deadline=None)
def test_word_by_word_ids_equal_whole_text_ids(texts):
    ours = WordTokenizer(TOKENIZER)
    got = [np.frombuffer(x.as_py(), "<u4").tolist() for x in ours.encode(pa.array(texts, pa.string()), 1)]
    assert got == [[*ours.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_special_token_spelled_out_counts_as_the_token():
    ours = WordTokenizer(TOKENIZER)
    text = "a <|endoftext|> b"
    got = np.frombuffer(ours.encode(pa.array([text]), 1)[0].as_py(), "<u4").tolist()
    assert got == [*ours.tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_every_token_is_packed_once_without_gaps(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([3, 20, 90])) for _ in range(80)] + ODD_TEXTS
    docs = spark.createDataFrame(rows(texts) + rows(texts)[:5], DOCUMENTS).repartition(3)
    packed = pack(token_pieces(docs, TOKENIZER, capacity=100), capacity=100).collect()
    whole = WordTokenizer(TOKENIZER).encode(pa.array(texts, pa.string()), 1)
    for doc, copies in Counter(range(len(texts))).items():
        ids = np.frombuffer(whole[doc].as_py(), "<u4")
        own = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert len(own) == -(-len(ids) // 100) * (2 if doc < 5 else 1)
        for r in own:
            assert r["length"] == min(100, len(ids) - r["start"]) and r["start"] == 100 * r["piece"]
            assert zlib.crc32(r["ids"]) == zlib.crc32(ids[r["start"]:r["start"] + 100].astype("<u4").tobytes())
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert len(sequences) == best_fit_decreasing([r["length"] for r in packed], 100)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert pack(token_pieces(docs, TOKENIZER)).count() == 0
    pieces = spark.createDataFrame([(5, "x", 1), (9, None, 2)], "length long, task string, rank int")
    assert {(r["length"], r["task"], r["rank"]) for r in pack(pieces, 10).collect()} == {(5, "x", 1), (9, None, 2)}
