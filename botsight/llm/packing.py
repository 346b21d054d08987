"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed longest first, each into the open
sequence with the least room that still holds it.  Where a piece goes depends
only on its length, so the plan is made from the counts per length (at most
one per token of the capacity, whatever the corpus), and every piece then
looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored, unused_name
from .text import find, spread, words_of

# Letters and other printable ASCII are never joined by the tokenizer.  An
# apostrophe may belong to either side; bytes from 0x80 are left to the tokenizer.
_TOKEN_KINDS = np.full(256, 2, np.uint8)
_TOKEN_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_TOKEN_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_TOKEN_KINDS[[ord("'"), *range(0x80, 0x100)]] = 4
_KNOWN_WORDS = 600_000
_RUN_WORDS, _MARK = 100, "|"


class WordTokenizer:
    """Token ids of many texts, with each distinct word tokenised once.

    For vocabularies that lower-case, drop white space and never join words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after the other, and how many each has.

        A run of words is tokenised as one text with a mark after each, which costs much less than many short texts.
        """
        ids, lengths = [], []
        runs = [words[i:i + _RUN_WORDS] for i in range(0, len(words), _RUN_WORDS)]
        marked = self.tokenizer.encode_batch_fast(["".join(f"{word} {_MARK} " for word in run) for run in runs], add_special_tokens=False)
        for run, encoding in zip(runs, marked, strict=True):
            own = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(np.isin(own, self.mark))
            if len(ends) == len(run):
                ids.append(np.delete(own, ends))
                lengths.append(np.diff(ends, prepend=-1) - 1)
            else:  # some word holds the mark itself
                single = [e.ids for e in self.tokenizer.encode_batch_fast(run, add_special_tokens=False)]
                ids += [np.array(x, np.uint32) for x in single]
                lengths.append(np.array([len(x) for x in single]))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        new, lengths = self._ids_of(texts)
        keys = np.concatenate([self.keys, hashes])
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        lengths = np.concatenate([self.lengths, lengths])
        order = np.argsort(keys, kind="stable")  # merges the two sorted parts, whose sizes differ much
        self.keys, self.starts, self.lengths = keys[order], starts[order], lengths[order]
        self.ids = np.concatenate([self.ids, new])

    def encode(self, column: pa.Array, end_id: int) -> pa.Array:
        """Each text's ids, then ``end_id``, as little-endian unsigned 32-bit numbers."""
        out = []
        for first, last, data, words in words_of(column, _TOKEN_KINDS):
            if len(self.keys) > _KNOWN_WORDS:
                self._forget()
            distinct, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            new = np.flatnonzero(find(self.keys, distinct) < 0)
            if len(new):
                text = data.tobytes()
                spans = zip(words.starts[where[new]].tolist(), words.ends[where[new]].tolist(), strict=True)
                self._learn(distinct[new], [text[a:b].decode("utf-8", "replace") for a, b in spans])
            rows = find(self.keys, distinct)[inverse]
            lengths = self.lengths[rows]
            ids = self.ids[spread(self.starts[rows], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
            for i in range(last - first):
                out.append(np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id)).astype("<u4").tobytes())
        # A special token's own spelling counts as that token, which words alone would not show.
        for i, text in enumerate(column) if self._has_special(column) else ():
            if text.is_valid and any(s in text.as_py() for s in self.special):
                ids = self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                out[i] = np.array([*ids, end_id], "<u4").tobytes()
        return pa.array(out, pa.binary())

    def _has_special(self, column: pa.Array) -> bool:
        import pyarrow.compute as pc

        return any(pc.any(pc.match_substring(column, s)).as_py() for s in self.special)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Token ids of a text (null: empty), closed by ``end_id``, as packed 32-bit numbers."""

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return _tokenizer(tokenizer_file).encode(column, end_id)

    return encode(text)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as token pieces that fit into a sequence: doc_id, piece, start, length, ids.

    Only documents longer than ``capacity`` are cut, into full pieces and a
    last one with the rest.  A null or empty text is its ``end_id`` alone.
    Repeated rows stay separate documents; other columns are left out.
    """
    ids = docs.select("doc_id", token_ids(F.col("text"), tokenizer_file, end_id).alias("all_ids"))
    tokens = F.octet_length("all_ids") / 4
    pieces = ids.select("doc_id", "all_ids", F.explode(F.sequence(F.lit(0), (F.ceil(tokens / capacity) - 1).cast("int"))).alias("piece"))
    return pieces.select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.substring("all_ids", F.col("piece") * capacity * 4 + 1, F.lit(capacity * 4)).alias("ids"),
    ).select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


class OpenSequences:
    """Open sequences by room left, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, there: bool) -> None:
        node = room + self.leaves
        self.tree[node] = there
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.groups[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        group = self.groups[room].pop()
        if not self.groups[room]:
            self._mark(room, False)
        return group

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over pieces counted by length.

    Each row (length, first rank, first sequence, offset, pieces per sequence)
    places the pieces of that length from that rank on, up to the next row.
    """
    rows, opened, spaces = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = spaces.tightest(length)
            if room is None:
                room, (first, bins) = capacity, (opened, -(-left // (capacity // length)))
                opened += bins
            else:
                first, bins = spaces.take(room)
            each = room // length
            full = min(bins, left // each)
            if full:
                rows.append((length, rank, first, capacity - room, each))
                spaces.add(room - each * length, first, full)
                rank, left, first, bins = rank + full * each, left - full * each, first + full, bins - full
            if bins and left:  # fewer than a whole sequence would take
                rows.append((length, rank, first, capacity - room, each))
                spaces.add(room - left * length, first, 1)
                rank, left, first, bins = rank + left, 0, first + 1, bins - 1
            spaces.add(room, first, bins)
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a sequence_id and its offset there.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are
    kept.  Pieces fill their sequences from offset 0 without gaps.  Lengths are
    shared by many pieces, so ranks are counted within the tasks that
    wrote them and shifted by the counts of the tasks before.
    """
    task, nth, before, place = (unused_name(pieces, name) for name in ("task", "nth", "before", "place"))
    kept = pieces.columns
    pieces = stored(pieces.withColumn(task, F.spark_partition_id()), "pieces")
    earlier = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("length", task).agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(totals, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    @F.arrow_udf("sequence_id long, offset long")
    def put(length: pa.Array, rank: pa.Array) -> pa.Array:
        plan = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted((plan[:, 0] << 44) + plan[:, 1], (length << 44) + rank, side="right") - 1
        _, first_rank, first, offset, each = plan[at].T
        into, within = np.divmod(rank - first_rank, each)
        return pa.StructArray.from_arrays([pa.array(first + into), pa.array(offset + within * length)], ["sequence_id", "offset"])

    counts = counts.select("length", task, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    rank = F.row_number().over(Window.partitionBy("length", task).orderBy(F.lit(0))) - 1
    ranked = pieces.withColumn(nth, rank).join(counts, ["length", task])
    placed = ranked.withColumn(place, put(F.col("length"), F.col(before) + F.col(nth)))
    return placed.select(*kept, f"{place}.sequence_id", f"{place}.offset")
