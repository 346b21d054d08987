import random
import re

import numpy as np
import pytest
from corpora import DOCUMENTS, ODD_TEXTS, edited, rows, sentence

from botsight.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def by_all_pairs(texts):
    """Component of each text from comparing every pair."""
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def corpus():
    rng = random.Random(8)
    texts = [sentence(rng, 60) for _ in range(40)]
    for base in texts[:12]:  # groups whose members are at times only linked through others
        texts += [edited(rng, base, rng.choice([0, 1, 1, 2, 3])) for _ in range(rng.choice([1, 2, 25]))]
    texts += ["One two three", "one TWO  three", "one two", *ODD_TEXTS]
    return texts


@pytest.mark.parametrize("block_shingles", [nd.BLOCK_SHINGLES, 300])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block_shingles)
    texts = corpus()
    got = {r["doc_id"]: r for r in nd.near_duplicates(spark.createDataFrame(rows(texts), DOCUMENTS)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == by_all_pairs(texts)
    assert all(r["n_shingles"] == len(shingles(texts[i])) and r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """A chain of small changes: neighbours are alike, but most sets are not like the one that a part hands on."""
    monkeypatch.setattr(nd, "BUCKET_SETS", 4)
    rng = np.random.default_rng(2)
    sketches = [rng.integers(0, 2**62, 4)]
    flips = nd.most_different_bits(0.75) * 3 // 4
    for _ in range(40):
        bits = np.unpackbits(sketches[-1].view(np.uint8))
        bits[rng.choice(256, flips, replace=False)] ^= 1
        sketches.append(np.packbits(bits).view(np.int64))
    order = rng.permutation(len(sketches))
    sets = [(i, [7], sketches[i].tolist()) for i in order.tolist()] + [(100 + i, [8 + i], sketches[i].tolist()) for i in range(9)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 4)
    try:
        links = nd.candidate_links(spark.createDataFrame(sets, "set_id long, bands array<long>, sketch array<long>"), 0.75)
        found = {r["node"]: r["component"] for r in nd.connected_components(links).collect()}
    finally:
        spark.conf.set(batch, before)
    assert found == dict.fromkeys(range(len(sketches)), 0)


def test_one_document_of_each_group_stays(spark):
    texts = corpus()
    given = rows(texts)
    docs = spark.createDataFrame([(*r, "extra") for r in [*given, given[0], (None, texts[1], None, None, None)]], DOCUMENTS + ", row_key string")
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    kept = [r["doc_id"] for r in kept.collect()]
    groups = by_all_pairs(texts)
    assert sorted(kept) == sorted(set(groups))


def test_similar_small_sets_share_a_bucket():
    values = np.random.default_rng(4).integers(0, 2**64, (20_000, 4), dtype=np.uint64)
    whole, part = (nd.band_keys(np.stack([nd.min_hashes(v) for v in sets])) for sets in (values, values[:, :3]))
    assert (whole == part).any(1).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert nd.near_duplicates(docs).count() == 0 and nd.keep_one_of_each(docs).count() == 0
