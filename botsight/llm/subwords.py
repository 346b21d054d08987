"""Sampling distinct subword segmentations of whole texts, and decoding them.

A word's segmentations are the paths of a lattice of vocabulary pieces, and a
text's are all combinations of those of its words.  Adding Gumbel noise to the
log-probability of every segmentation and taking the k best samples k without
replacement.  The search does this without listing them: noise is drawn for whole
groups of segmentations from the top, and the best group is opened next, so
only k paths are ever completed.  Many texts are searched at once with numpy.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import chunks, find, mix, spread, text_buffer

SPACE = "▁"  # stands for a space in vocabulary files
_MOST_ARCS, _MOST_WORD_BYTES = 1_000_000, 4_000_000
_UNKNOWN = -12.0
_WORD_END = 0x1FFFFF  # no character has this code
_STEP = 0x9E3779B97F4A7C15


class Pieces:
    """A vocabulary with log-probabilities that fall with the merge rank, as 1 / (rank + 10)."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.texts: list[bytes] = []
        normal = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            if model.is_byte(i):
                self.texts.append(bytes([int(piece[3:-1], 16)]))
            else:
                self.texts.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.encode())
                if self.texts[-1] and " " not in piece.lstrip(" "):
                    normal.append((-model.get_score(i), i, piece))
        self.lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self._spelled, self._starts = np.frombuffer(b"".join(self.texts), np.uint8), np.cumsum(self.lengths) - self.lengths
        self.bytes = {self.texts[i]: i for i in range(model.get_piece_size()) if model.is_byte(i)}
        total = np.log(np.sum(1 / (np.arange(len(normal)) + 10)))
        self.known = {piece: (i, float(-np.log(rank + 10) - total)) for rank, (_, i, piece) in enumerate(sorted(normal))}
        self.logs = np.full(len(self.texts), _UNKNOWN)
        # A trie: each (state, character) that goes on leads to a state, which may end a piece.
        states: dict[tuple[int, str], int] = {}
        ends = {}
        for piece, (i, value) in self.known.items():
            self.logs[i], state = value, 0
            for character in piece:
                state = states.setdefault((state, character), len(states) + 1)
            ends[state] = i
        steps = np.array([state << 21 | ord(character) for state, character in states])
        order = np.argsort(steps)
        self._steps, self._state = steps[order], order + 1
        self._ends = np.array([ends.get(state, -1) for state in range(len(states) + 1)])

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and ids of all pieces in some words' character codes; each word is followed by _WORD_END."""
        at, state, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            step = find(self._steps, state << 21 | codes[at + length])
            at, state = at[step >= 0], self._state[step[step >= 0]]
            length += 1
            piece = self._ends[state]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), length), piece[whole]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def spell(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that pieces stand for; a whole text's begins with a space of its own."""
        return self._spelled[spread(self._starts[ids], self.lengths[ids])].tobytes()


def parts_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts that no piece crosses, and where each text's begin among them.

    A part is a line end, or a word with all spaces before it.  Every text that is
    not empty gets a space before it, as the tokenizer does.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, offsets = text_buffer(texts)
    space, line_end = data == 0x20, data == 0x0A
    starts = np.zeros(len(data), bool)
    starts[1:] = line_end[1:] | line_end[:-1] | (space[1:] & ~space[:-1])
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    places = np.flatnonzero(starts)
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(np.append(places, len(data))), pa.py_buffer(np.ascontiguousarray(data))])
    return parts, np.searchsorted(places, offsets)


def stream(seeds: np.ndarray, number: int) -> np.ndarray:
    """Seeds of their own for the number-th use of each seed."""
    return mix(seeds + np.uint64((number + 1) * _STEP % 2**64))


def uniform(seeds: np.ndarray, number: int) -> np.ndarray:
    """The number-th draw from 0 to 1 of each seed, whatever the others are."""
    drawn = mix(stream(seeds, number))
    return ((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Lattices:
    """Lattices of many words in flat arrays.

    Each node's arcs lie together, longest (mostly likeliest) first.  An arc has a piece, its
    probability given the node, the sum up to it, the next node (-1: the end) and its node's first arc.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.words: dict[bytes, int] = {}
        self.word_bytes = 0
        self.first = np.empty(0, np.int32)  # of each node
        self.piece, self.next, self.head = (np.empty(0, np.int32) for _ in range(3))
        self.chance, self.upto = np.empty(0), np.empty(0)

    def nodes_of(self, parts: pa.Array) -> np.ndarray:
        """The first node of each part's lattice.  Lattices of earlier calls are forgotten when they take too much memory."""
        coded = parts.dictionary_encode()
        data, offsets = text_buffer(coded.dictionary)
        data, offsets = data.tobytes(), offsets.tolist()
        words = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        if len(self.piece) > _MOST_ARCS or self.word_bytes > _MOST_WORD_BYTES:
            self.clear()
        self._add([w for w in words if w not in self.words])
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]

    def _add(self, new: list[bytes]) -> None:
        """Build the lattices of new words, all at once."""
        if not new:
            return
        # Every character is a node, and so is the end after each word.
        joined, lengths = b"".join(new), np.fromiter(map(len, new), np.int64, len(new))
        characters = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        # Bytes 0x80 to 0xBF continue a character.
        sizes = np.add.reduceat((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80, np.cumsum(lengths) - lengths, dtype=np.int64)
        ends_at = np.cumsum(sizes + 1) - 1
        starts_at = ends_at - sizes
        codes = np.full(len(characters) + len(new), _WORD_END, np.int64)
        codes[spread(starts_at, sizes)] = characters
        at_end = codes == _WORD_END
        node, length, piece = self.pieces.occurrences(codes)

        # A character that no piece starts with is written as its bytes, one after the other.
        bare = ~at_end
        bare[node] = False
        lost = np.flatnonzero(bare)
        spelled = [chr(c).encode() for c in codes[lost].tolist()]
        node, length = np.concatenate([node, lost]), np.concatenate([length, np.ones(len(lost), np.int64)])
        piece = np.concatenate([piece, np.array([self.pieces.bytes[b[:1]] for b in spelled], np.int64)])

        # Sum the weights of all ways to the word's end, from the last characters to the first.
        left = np.repeat(ends_at, ends_at - starts_at + 1) - np.arange(len(codes))
        order = np.argsort(((left[node] * len(codes) + node) << 8) - length)
        node, piece = node[order], piece[order]
        to, value = node + length[order], self.pieces.logs[piece]
        groups = np.flatnonzero(np.diff(node, prepend=-1))
        heads, bounds, mass = node[groups], np.append(groups, len(node)), np.zeros(len(codes))
        levels = np.searchsorted(left[heads], np.arange(1, left.max() + 2))
        for a, b in zip(levels[:-1].tolist(), levels[1:].tolist(), strict=True):
            own = slice(bounds[a], bounds[b])
            value[own] += mass[to[own]]
            mass[heads[a:b]] = np.logaddexp.reduceat(value[own], groups[a:b] - bounds[a])

        chance = np.exp(value - mass[node])
        upto, counts = chance.copy(), np.diff(bounds)
        for rank in range(1, counts.max()):
            at = groups[counts > rank] + rank
            upto[at] += upto[at - 1]
        upto[bounds[1:] - 1] = 2.0  # rounding must not leave a gap
        first = np.zeros(len(codes), np.int64)
        first[heads] = groups

        nodes, done = len(self.first), len(self.piece)
        after = np.where(at_end[to], -1, nodes + to)
        rest, rest_after = [], []
        for i, tail in zip(lost.tolist(), spelled, strict=True):
            if len(tail) > 1:
                at = nodes + len(codes) + len(rest)
                rest += [self.pieces.bytes[tail[k:k + 1]] for k in range(1, len(tail))]
                rest_after += [*range(at + 1, at + len(tail) - 1), after[first[i]]]
                after[first[i]] = at
        sure = np.ones(len(rest))
        own_heads = done + np.repeat(groups, counts)
        for name, parts in (("first", (done + first, done + len(piece) + np.arange(len(rest)))), ("piece", (piece, rest)), ("next", (after, rest_after)), ("head", (own_heads, done + len(piece) + np.arange(len(rest)))),
                            ("chance", (chance, sure)), ("upto", (upto, 2 * sure))):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, *(np.asarray(part, old.dtype) for part in parts)]))
        self.words.update(zip(new, (nodes + starts_at).tolist(), strict=True))
        self.word_bytes += sum(map(len, new))

    def complete(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Arcs of a random path from each node to its word's end, path after path, and each arc's path."""
        path, arcs, paths = np.arange(len(nodes)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(path):
            at, drawn = self.first[nodes].astype(np.int64), uniform(seeds[path], len(arcs))
            rest = np.flatnonzero(self.upto[at] < drawn)
            while len(rest):
                at[rest] += 1
                rest = rest[self.upto[at[rest]] < drawn[rest]]
            arcs.append(at)
            paths.append(path)
            nodes = self.next[at]
            path, nodes = path[nodes >= 0], nodes[nodes >= 0]
        arcs, paths = np.concatenate(arcs), np.concatenate(paths)
        order = np.argsort(paths, kind="stable")
        return arcs[order], paths[order]

    def other_arcs(self, excluded: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """A random arc of each row's node, but for the row's ``excluded`` arcs (-1: none); the last of them is one of the node."""
        at = self.head[excluded[:, -1]].astype(np.int64)
        drawn = uniform(seeds, 0) * (1 - np.where(excluded >= 0, self.chance[excluded], 0).sum(1))
        chosen, rest = np.full(len(at), -1), np.arange(len(at))
        while len(rest):
            free = ~(excluded[rest] == at[rest, None]).any(1)
            chosen[rest[free]] = at[rest[free]]
            drawn[rest[free]] -= self.chance[at[rest[free]]]
            rest = rest[((drawn[rest] > 0) | (chosen[rest] < 0)) & (self.upto[at[rest]] < 2.0)]
            at[rest] += 1
        return chosen


class _Search:
    """Segmentations found so far of many texts, and the groups of others that leave them.

    All segmentations lie in flat arrays.  A group leaves a segmentation at one of its arcs, and
    ``groups`` has the greatest perturbed log-probability of each, -inf where nothing is left.
    """

    def __init__(self, lattices: Lattices, starts: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.lattices, self.starts, self.bounds, self.seeds, self.round = lattices, starts, bounds, seeds, 1
        self.arcs, self.words, self.groups = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.text, self.begin, self.since, self.score, self.log_prob = np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)
        self.excluded = np.empty((0, 1), np.int64)
        texts, words = np.arange(len(seeds)), np.arange(len(starts))
        text_of_word = np.repeat(texts, np.diff(bounds))
        arcs, words = lattices.complete(starts, self._word_seeds(text_of_word, words))
        ends = np.searchsorted(words, bounds)
        self._add(texts, arcs, words, np.diff(ends), np.zeros(len(texts), np.int64), -np.log(-np.log(uniform(seeds, 0))), np.full((len(texts), 1), -1))

    def _word_seeds(self, text: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Seeds for words of texts, new ones for each round of the search."""
        return mix(stream(self.seeds, self.round)[text] + (word - self.bounds[text]).astype(np.uint64))

    def _add(self, text, arcs, words, sizes, since, score, excluded) -> None:
        """Take in a new segmentation of each text and draw the maxima of the groups that leave it at or after its arc ``since``."""
        begin = np.cumsum(sizes) - sizes
        chance = self.lattices.chance[arcs]
        sums = np.concatenate([[0.0], np.cumsum(np.log(chance))])
        others = 1 - chance
        others[begin + since] -= np.where(excluded >= 0, self.lattices.chance[excluded], 0).sum(1)
        place = np.arange(len(arcs)) - np.repeat(begin, sizes)
        open_ = (place >= np.repeat(since, sizes)) & (others > 1e-12)
        own = np.flatnonzero(open_)
        mass = (sums[:-1] - np.repeat(sums[begin], sizes))[own] + np.log(others[own])
        seeds = mix(stream(self.seeds, -self.round)[np.repeat(text, sizes)[own]] + place[own].astype(np.uint64))
        groups = np.full(len(arcs), -np.inf)
        with np.errstate(over="ignore"):
            # The greatest of a group's perturbed values, given that it is below this segmentation's.
            groups[own] = mass - np.log(np.exp(mass - np.repeat(score, sizes)[own]) - np.log(uniform(seeds, 1)))
        self.log_prob = np.append(self.log_prob, sums[begin + sizes] - sums[begin])
        self.begin = np.append(self.begin, self.begin[-1] + begin + sizes)
        self.arcs, self.words, self.groups = (np.concatenate(x) for x in ((self.arcs, arcs), (self.words, words), (self.groups, groups)))
        self.text, self.since, self.score = (np.concatenate(x) for x in ((self.text, text), (self.since, since), (self.score, score)))
        width = max(self.excluded.shape[1], excluded.shape[1])
        self.excluded = np.concatenate([np.pad(x, ((0, 0), (width - x.shape[1], 0)), constant_values=-1) for x in (self.excluded, excluded)])

    def best_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its best group's value (-inf: no segmentation is left) and the segmentation that it leaves."""
        best = np.maximum.reduceat(self.groups, self.begin[:-1])
        order = np.lexsort((best, self.text))
        last = order[np.append(np.flatnonzero(np.diff(self.text[order])), len(order) - 1)]
        return best[last], last

    def open_best(self) -> bool:
        """Complete one more segmentation of every text that has more; whether there was any."""
        score, source = self.best_groups()
        source, score = source[score > -np.inf], score[score > -np.inf]
        if not len(source):
            return False
        self.round += 1
        lattices, text = self.lattices, self.text[source]
        sizes = self.begin[source + 1] - self.begin[source]
        places = spread(self.begin[source], sizes)
        hits = np.flatnonzero(self.groups[places] == np.repeat(score, sizes))
        rows = np.searchsorted(np.cumsum(sizes), hits, side="right")
        leave = places[hits[np.searchsorted(rows, np.arange(len(source)))]]
        self.groups[leave] = -np.inf
        since = leave - self.begin[source]
        again = (since == self.since[source])[:, None]
        excluded = np.column_stack([np.where(again, self.excluded[source], -1), self.arcs[leave]])
        excluded = excluded[:, (excluded >= 0).any(0)]
        word = self.words[leave]
        arc = lattices.other_arcs(excluded, stream(self._word_seeds(text, word), 0))

        # What follows: the rest of this word, if there is any, and all later words.
        after = lattices.next[arc]
        from_word = word + (after < 0)
        counts = self.bounds[text + 1] - from_word
        words = spread(from_word, counts)
        nodes = self.starts[words]
        heads = np.cumsum(counts) - counts
        nodes[heads[after >= 0]] = after[after >= 0]
        arcs, paths = lattices.complete(nodes, self._word_seeds(np.repeat(text, counts), words))
        ends = np.searchsorted(paths, np.append(heads, len(nodes)))
        tails = np.diff(ends)
        total = since + 1 + tails
        begin = np.cumsum(total) - total
        new_arcs, new_words = np.empty(total.sum(), np.int64), np.empty(total.sum(), np.int64)
        kept, kept_to, tail_to = spread(self.begin[source], since), spread(begin, since), spread(begin + since + 1, tails)
        new_arcs[kept_to], new_words[kept_to] = self.arcs[kept], self.words[kept]
        new_arcs[begin + since], new_words[begin + since] = arc, word
        new_arcs[tail_to], new_words[tail_to] = arcs, words[paths]
        self._add(text, new_arcs, new_words, total, since, score, excluded)
        return True


def sample_segmentations(lattices: Lattices, texts: pa.Array, seeds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Up to k distinct segmentations of each text, all if there are fewer.

    Returns each one's text, log-probability and chance of being among the k, and
    the ids of all pieces with the bounds between segmentations.  Those of one text come in
    the order in which they were drawn.
    """
    parts, bounds = parts_of(texts)
    some = np.flatnonzero(np.diff(bounds))  # a text without parts has one segmentation, without pieces
    none = np.flatnonzero(np.diff(bounds) == 0)
    text, log_prob, inclusion = none, np.zeros(len(none)), np.ones(len(none))
    pieces, ends = np.empty(0, np.int64), np.zeros(len(none) + 1, np.int64)
    if len(some):
        search = _Search(lattices, lattices.nodes_of(parts), np.append(bounds[some], bounds[-1]), seeds[some])
        for _ in range(k - 1):
            if not search.open_best():
                break
        threshold = search.best_groups()[0][search.text]
        with np.errstate(over="ignore"):
            chance = np.where(threshold > -np.inf, -np.expm1(-np.exp(search.log_prob - np.where(threshold > -np.inf, threshold, 0))), 1.0)
        text, log_prob, inclusion = (np.concatenate(x) for x in ((text, some[search.text]), (log_prob, search.log_prob), (inclusion, chance)))
        pieces, ends = lattices.piece[search.arcs], np.concatenate([ends, search.begin[1:]])
    return text, log_prob, inclusion, pieces, ends


@lru_cache(maxsize=1)
def _lattices(path: str) -> Lattices:
    return Lattices(Pieces(path))


def sampled_segmentations(docs: DataFrame, vocabulary_file: str, k: int) -> DataFrame:
    """Up to k distinct segmentations of each row of ``docs`` (doc_id, text).

    Rows: doc_id, sample (from 1), ids, log_prob, inclusion, restored.  ``ids`` are packed
    little-endian 32-bit numbers; ``restored`` tells whether they decode to the text.  Draws are seeded
    by doc_id, so a row gives the same samples wherever it runs.  A null or empty text has one
    segmentation without pieces.
    """
    columns = ["doc_id", "sample", "ids", "log_prob", "inclusion", "restored"]

    def sample(batches):
        lattices = _lattices(vocabulary_file)
        for batch in batches:
            seeds = mix(batch["seed"].to_numpy().view(np.uint64))
            for first, last in chunks(text_buffer(batch["text"])[1]):
                texts = batch["text"].slice(first, last - first)
                text, log_prob, inclusion, pieces, ends = sample_segmentations(lattices, texts, seeds[first:last], k)
                order = np.argsort(text, kind="stable")
                number = np.empty(len(text), np.int32)
                number[order] = np.arange(len(text)) - np.searchsorted(text[order], text[order]) + 1
                spelled = lattices.pieces.spell(pieces)
                cuts = np.concatenate([[0], np.cumsum(lattices.pieces.lengths[pieces])])[ends].tolist()
                own = texts.cast(pa.large_binary()).to_pylist()
                restored = [spelled[a + 1:b] == (own[t] or b"") for t, a, b in zip(text.tolist(), cuts[:-1], cuts[1:], strict=True)]
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(4 * ends), pa.py_buffer(pieces.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first).take(pa.array(text)), pa.array(number), ids.cast(pa.binary()),
                                                  pa.array(log_prob), pa.array(inclusion), pa.array(restored, pa.bool_())], columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sample int, ids binary, log_prob double, inclusion double, restored boolean"
    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("seed")).mapInArrow(sample, schema)


def decoded(ids: Column, vocabulary_file: str) -> Column:
    """The text that packed piece ids stand for."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pieces = _lattices(vocabulary_file).pieces
        return pa.array([None if x is None else pieces.spell(np.frombuffer(x, "<u4"))[1:].decode("utf-8", "replace") for x in column.to_pylist()], pa.string())

    return decode(ids)
