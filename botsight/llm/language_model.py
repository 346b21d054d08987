"""A hashed maximum-entropy language model, trained and applied over a whole corpus.

Words are the leaves of a tree of classes with 16 branches each, so a word's
probability is the product of a few choices.  Each choice is a softmax over
hashed features of its context.  The word before informs every choice, down to
that of the word within its smallest class.  The pair before, and the word before
that alone (a skip), inform the two choices nearest to the root.  The weights are
trained by gradient steps on all text, in parallel parts that are averaged.
Without any weight, a branch has its share of the training counts.

Words with at least a fixed share of all tokens are frequent; there can only be
so many, and every task has their counts.  All other tokens share one leaf, and
travel by hash to the counts of rare words, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .text import find, mix, words_of

BRANCHES, LEVEL_BITS = 16, 4
FEATURE_LEVELS = (None, 2, 2)  # from the root on, the levels that the word, the pair and the skip inform; None for all
FREQUENT_SHARE = 2e-6  # so at most 500,000 words are frequent
SLICE_TOKENS = 8_000_000
LEAST_PARTS, ROW_TOKENS = 12, 32  # a training part sends back a whole weight table, so it has at least 32 tokens for each row
LARGEST_WEIGHT = np.float32(20)
END, START = np.uint64(1), np.uint64(2)  # hashes that stand for the ends and beginnings of texts
_PART_ROWS, _STEP_TOKENS = 512, 4096


@dataclass
class Vocabulary:
    """Counts of the training tokens; arrays by word hold the frequent words, sorted by hash."""

    tokens: int
    distinct: int
    least_frequent: float  # the count from which on words are frequent
    hashes: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray  # each word's place in the tree, and last that of all rare words together
    levels: list[int]  # the first class of each level, from the root to the smallest classes
    log_shares: np.ndarray  # of each class's branches

    @property
    def rare_mass(self) -> float:
        return _rare_mass(self.tokens, self.distinct, self.counts)

    @property
    def weight_rows(self) -> int:
        """The size of the weight table: it doubles with the number of frequent words."""
        return 1 << max(16, int(2 * len(self.hashes)).bit_length())


def _rare_mass(tokens: int, distinct: int, frequent: np.ndarray) -> float:
    return tokens - frequent.sum() + 0.5 * (distinct - len(frequent) + 1)


def _sequences(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, token hashes, word endings, text of each token); each text closes with an end token."""
    for first, _, data, words in words_of(column):
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        place = np.arange(len(words.hashes)) + text
        tokens = np.full(len(place) + len(words.counts), END, np.uint64)
        tokens[place] = words.hashes
        endings = np.zeros(len(tokens), np.int32)
        endings[place] = data[words.ends - 1].astype(np.int32) << 8
        longer = words.ends - words.starts > 1
        endings[place[longer]] |= data[words.ends[longer] - 2]
        of_text = np.repeat(np.arange(len(words.counts)), words.counts + 1)
        yield first, tokens, endings, of_text


def count_tokens(texts: DataFrame) -> DataFrame:
    """(hash, n, ending) of every distinct token of the ``text`` column; null texts are empty."""

    def count(batches):
        for batch in batches:
            parts = [(t, e) for _, t, e, _ in _sequences(batch["text"])]
            if parts:
                hashes, first, n = np.unique(np.concatenate([t for t, _ in parts]), return_index=True, return_counts=True)
                endings = np.concatenate([e for _, e in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(endings)], ["hash", "n", "ending"])

    counted = texts.select("text").mapInArrow(count, "hash long, n long, ending int")
    return counted.groupBy("hash").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, frequent words and their classes; words with the same last two bytes are neighbours in the tree."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(3.0, FREQUENT_SHARE * tokens)
    frequent = counts.where(F.col("n") >= least).toArrow()
    hashes, n, endings = (frequent[c].to_numpy() for c in ("hash", "n", "ending"))
    order = np.argsort(hashes.view(np.uint64))
    hashes, n, endings = hashes.view(np.uint64)[order], n[order], endings[order]
    leaves = np.zeros(len(n) + 1, np.int64)
    leaves[np.lexsort((hashes, -n, endings))] = np.arange(1, len(n) + 1)
    mass = np.zeros(len(leaves))
    mass[leaves] = np.append(n, _rare_mass(tokens, distinct, n))
    levels, shares = [], []
    while not levels or len(mass) > 1:
        mass = np.append(mass, np.zeros(-len(mass) % BRANCHES)).reshape(-1, BRANCHES)
        levels.append(sum(map(len, shares)))
        shares.append(np.log(np.maximum(mass / mass.sum(1, keepdims=True), 1e-30)).astype(np.float32))
        mass = mass.sum(1)
    return Vocabulary(tokens, distinct, least, hashes, n, leaves, levels[::-1], np.concatenate(shares))


def _contexts(tokens: np.ndarray, endings: np.ndarray, rare: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Hashes of the three contexts of each position."""
    seen = np.where(rare, endings.astype(np.uint64) + np.uint64(16), tokens)  # a rare word counts by its ending
    before, skipped = np.full((2, len(tokens)), START)
    before[1:] = np.where(of_text[1:] == of_text[:-1], seen[:-1], START)
    skipped[1:] = np.where(of_text[1:] == of_text[:-1], before[:-1], START)
    pair = mix(before) ^ (skipped * np.uint64(3))
    return np.stack([mix(x + np.uint64(k)) for k, x in enumerate((before, pair, skipped))])


def _choices(vocabulary: Vocabulary, words: np.ndarray, contexts: np.ndarray, weight_rows: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Classes on the way to each word and the branches taken, level by level, and each feature's weight rows for the first of them."""
    place = vocabulary.leaves[words]
    classes, branches = np.empty((2, len(vocabulary.levels), len(words)), np.int64)
    for k, first in reversed(list(enumerate(vocabulary.levels))):
        branches[k] = place & (BRANCHES - 1)
        place = place >> LEVEL_BITS
        classes[k] = first + place
    of_class = classes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = []
    for context, levels in zip(contexts, FEATURE_LEVELS, strict=True):
        hashed = (of_class[:levels] ^ context) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append((hashed >> np.uint64(65 - weight_rows.bit_length())).view(np.int64).ravel())
    return classes.ravel(), branches.ravel(), rows


def _scores(vocabulary: Vocabulary, weights: np.ndarray, classes: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each choice's branches, their exponentials, and the sums of those."""
    scores = vocabulary.log_shares.take(classes, 0)
    for feature in rows:
        scores[:len(feature)] += weights.take(feature, 0)
    raised = np.exp(scores)  # within the range of floats, as no weight is beyond LARGEST_WEIGHT
    return scores, raised, raised @ np.ones(BRANCHES, np.float32)


def _sums_by_row(rows: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct entries of ``rows``, and the sums of the ``values`` at their places; each array covers the first values."""
    keys, places = np.concatenate(rows), np.concatenate([np.arange(len(feature)) for feature in rows])
    order = np.lexsort((keys.astype(np.uint16), (keys >> 16).astype(np.uint16)))  # short integers sort fastest
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[begins], np.add.reduceat(values.take(places[order], 0), begins, axis=0)


def log_probabilities(vocabulary: Vocabulary, weights: np.ndarray, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log of each position's probability; ``words`` are indices of frequent words, -1 for all rare ones together."""
    found = np.empty(len(words))
    for lo in range(0, len(words), _STEP_TOKENS):
        part = words[lo:lo + _STEP_TOKENS]
        classes, branches, rows = _choices(vocabulary, part, contexts[:, lo:lo + _STEP_TOKENS], len(weights))
        scores, _, sums = _scores(vocabulary, weights, classes, rows)
        chosen = scores[np.arange(len(branches)), branches] - np.log(sums)
        found[lo:lo + _STEP_TOKENS] = chosen.reshape(-1, len(part)).sum(0, dtype=np.float64)
    return found


def train_weights(texts: DataFrame, vocabulary: Vocabulary, passes: int = 1, rate: float = 0.2) -> np.ndarray:
    """Weights (feature row, branch) after ``passes`` over all texts.

    Every partition takes its own steps.  A new row is the mean of the
    partitions' rows, each counting by the squared gradients it has met, so a
    context that few partitions have keeps what they learned.
    """
    spark = texts.sparkSession
    n_rows = vocabulary.weight_rows
    weights = np.zeros((n_rows, BRANCHES), np.float32)
    known = spark.sparkContext.broadcast(vocabulary)
    parts = LEAST_PARTS + vocabulary.tokens // (ROW_TOKENS * n_rows)
    for _ in range(passes):
        start = spark.sparkContext.broadcast(weights)

        def step(batches, start=start):
            words, own = known.value, start.value.copy()
            met = np.zeros(n_rows, np.float32)  # squared gradients of each row
            for batch in batches:
                for _, tokens, endings, of_text in _sequences(batch["text"]):
                    at = find(words.hashes, tokens)
                    contexts = _contexts(tokens, endings, at < 0, of_text)
                    for lo in range(0, len(tokens), _STEP_TOKENS):
                        part = slice(lo, lo + _STEP_TOKENS)
                        classes, branches, rows = _choices(words, at[part], contexts[:, part], n_rows)
                        _, miss, sums = _scores(words, own, classes, rows)
                        miss *= (-1 / sums)[:, None]
                        miss[np.arange(len(miss)), branches] += 1
                        touched, gradient = _sums_by_row(rows, miss)
                        met[touched] += np.einsum("ij,ij->i", gradient, gradient)
                        gradient *= (rate / np.sqrt(met[touched] + np.float32(1e-3)))[:, None]
                        gradient += own.take(touched, 0)
                        own[touched] = gradient.clip(-LARGEST_WEIGHT, LARGEST_WEIGHT)
            for lo in range(0, n_rows if met.any() else 0, _PART_ROWS):
                part = slice(lo, lo + _PART_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array([lo]), pa.array([met[part].tobytes()]), pa.array([own[part].tobytes()])], ["row", "met", "weights"])

        def average(batches):
            sums = {}  # at most one table, however many partitions there are
            for batch in batches:
                for lo, met, own in zip(*(batch[c].to_pylist() for c in ("row", "met", "weights")), strict=True):
                    met = np.frombuffer(met, np.float32).astype(np.float64)[:, None]
                    before, total = sums.get(lo, (0, 0))
                    sums[lo] = before + met, total + met * np.frombuffer(own, np.float32).reshape(-1, BRANCHES)
            for lo, (met, total) in sums.items():
                mean = np.divide(total, met, out=np.zeros_like(total), where=met > 0)  # a row that none has met is still zero
                yield pa.RecordBatch.from_arrays([pa.array([lo]), pa.array([mean.astype(np.float32).tobytes()])], ["row", "weights"])

        moved = texts.select("text").coalesce(parts).mapInArrow(step, "row long, met binary, weights binary").repartition("row")
        for r in moved.mapInArrow(average, "row long, weights binary").collect():
            weights[r["row"]:r["row"] + _PART_ROWS] = np.frombuffer(r["weights"], np.float32).reshape(-1, BRANCHES)
        start.unpersist()
    return weights


def _score_frequent(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, slices: int) -> DataFrame:
    """A row for each text with what its leaves and frequent words give, and blocks of rare tokens by slice."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    keys = [f for f in docs.schema if f.name != "text"]
    own = pa.schema([("row", pa.int64()), ("n_tokens", pa.int64()), ("n_frequent", pa.int64()), ("base", pa.float64()), ("modelled", pa.float64()),
                     ("slice", pa.int64()), ("batch", pa.int64()), ("texts", pa.binary()), ("hashes", pa.binary())])

    def score(batches):
        known, weights = shared.value
        logs = np.append(np.log10(known.counts + 0.5), 0)  # the last entry is that of rare words, which find() gives as -1
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            sums, rare_rows, rare_tokens = np.zeros((4, len(batch))), [], []
            for first, tokens, endings, of_text in _sequences(batch["text"]):
                at = find(known.hashes, tokens)
                modelled = log_probabilities(known, weights, at, _contexts(tokens, endings, at < 0, of_text)) / np.log(10)
                texts = of_text[-1] + 1
                for k, values in enumerate((None, at >= 0, logs[at], modelled)):
                    sums[k, first:first + texts] = np.bincount(of_text, values, texts)
                rare_rows.append(row + first + of_text[at < 0])
                rare_tokens.append(tokens[at < 0])

            def rows_of(n: int, keys_from=None, **columns: np.ndarray | list) -> pa.RecordBatch:
                filled = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in own]
                filled += [keys_from[f.name] if keys_from is not None else pa.nulls(n, batch[f.name].type) for f in keys]
                return pa.RecordBatch.from_arrays(filled, names=[*own.names, *(f.name for f in keys)])

            counts = sums[:2].astype(np.int64)
            yield rows_of(len(batch), batch, row=row + np.arange(len(batch)), n_tokens=counts[0], n_frequent=counts[1], base=sums[2], modelled=sums[3])
            if rare_rows:
                texts, tokens = np.concatenate(rare_rows), np.concatenate(rare_tokens)
                in_slice = (tokens & np.uint64(0x7FFFFFFF)).astype(np.int64) % slices
                order = np.argsort(in_slice, kind="stable")
                found, begins = np.unique(in_slice[order], return_index=True)
                parts = np.split(order, begins[1:]) if len(order) else []
                yield rows_of(len(found), slice=found, batch=np.full(len(found), row), texts=[texts[p].tobytes() for p in parts], hashes=[tokens[p].tobytes() for p in parts])
            row += len(batch)

    schema = "row long, n_tokens long, n_frequent long, base double, modelled double, slice long, batch long, texts binary, hashes binary"
    return stored(docs.mapInArrow(score, ", ".join([schema, *(f"`{f.name}` {f.dataType.simpleString()}" for f in keys)])), "scores")


def _rare_sums(blocks: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """(row, rare_log, n_seen): the sum of log10(count + 0.5) over each text's rare tokens, and how many training has.

    Blocks go to the slice of the counts that they need and come back as
    blocks, so the number of rows stays that of the texts however many slices there are.
    """

    def look_up(counts: pa.Table, blocks: pa.Table) -> pa.Table:
        keys = counts["hash"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        n, keys = np.append(counts["n"].to_numpy()[order], 0), keys[order]  # the last one is for unseen tokens
        found = [n[find(keys, np.frombuffer(h.as_py(), np.uint64))].tobytes() for h in blocks["hashes"]]
        return pa.table({"batch": blocks["batch"], "texts": blocks["texts"], "counts": pa.array(found, pa.binary())})

    def add_up(blocks: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(blocks["texts"].to_pylist()), np.int64)
        found = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.int64)
        rows, which = np.unique(rows, return_inverse=True)
        sums = [np.bincount(which, values, len(rows)) for values in (np.log10(found + 0.5), found > 0)]
        return pa.table({"row": rows, "rare_log": sums[0], "n_seen": sums[1].astype(np.int64)})

    pairs = rare_counts.groupBy("slice").cogroup(blocks.groupBy("slice"))
    found = pairs.applyInArrow(look_up, "batch long, texts binary, counts binary")
    return found.groupBy("batch").applyInArrow(add_up, "row long, rare_log double, n_seen long")


def score_texts(docs: DataFrame, training: DataFrame, passes: int = 1) -> DataFrame:
    """``docs`` without its text, and n_tokens, n_known, train_tokens, base_score and score.

    Both inputs have a ``text``; a null one is empty and has its end token
    only.  ``score`` is the log10 probability of a text under the model,
    ``base_score`` that of its words by their smoothed counts alone.  All of
    ``training`` is counted, and learned from ``passes`` times; a corpus under about a
    million tokens gains from more than one.  A column of ``docs`` named like a result is replaced by it.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    docs = docs.select(*[F.col(f"`{c}`").alias(f"given{i}") for i, c in enumerate(kept)], "text")
    counts = stored(count_tokens(training), "token-counts")
    words = learn_vocabulary(counts)
    slices = 1 + words.tokens // SLICE_TOKENS
    scored = _score_frequent(docs, words, train_weights(training, words, passes), slices)
    rare = counts.where(F.col("n") < words.least_frequent).withColumn("slice", F.col("hash").bitwiseAND(F.lit(0x7FFFFFFF)) % slices).select("slice", "hash", "n")
    sums = _rare_sums(scored.where("slice is not null").select("slice", "batch", "texts", "hashes"), rare)
    texts = scored.where("slice is null").drop("slice", "batch", "texts", "hashes").join(sums, "row", "left")
    rare_log, n_seen = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("n_seen", F.lit(0))
    mass = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    return texts.select(
        *[F.col(f"given{i}").alias(c) for i, c in enumerate(kept)], "n_tokens", (F.col("n_frequent") + n_seen).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("modelled") + rare_log - (F.col("n_tokens") - F.col("n_frequent")) * float(np.log10(words.rare_mass))).alias("score"))
