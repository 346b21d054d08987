"""Finding personal data: fixed patterns, and a trained sequence model that adds to them.

The patterns give e-mail addresses, IP addresses, card and phone numbers.  A
linear-chain conditional random field over word shapes then marks what looks
like them without fitting a pattern, such as a phone number without its country
code: it is also shown the matches written in other ways.  Its spans are added where no
pattern has matched and nothing speaks against their kind; a pattern's span always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import hashed_sample, stored
from .text import chunks, text_buffer

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind (its place in KINDS), start, end (exclusive), in code points

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The lookbehind starts matches at the first digit of a run only: a later start cannot match either.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterable[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start.  Matches that fail their check are dropped."""
    spans = [(0, a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if 13 <= m.end() - m.start() <= 40:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


# Word shapes -----------------------------------------------------------------------

_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACES = " \t\n\r\x0b\x0c"
_EDGES = ".,;:!?\"'()[]<>"
_RUNS = re.compile(r"[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]")
PLAIN = "plain"


def shape_features(word: str) -> tuple[str, ...]:
    """Features of a word's shape; words without a digit or @ share one."""
    if not _MARKED.search(word):
        return (PLAIN,)
    runs = [("A" if r[0].isupper() else "a" if r.isalpha() else f"9{min(len(r), 5)}" if r[0].isdecimal() else r) for r in _RUNS.findall(word.strip(_EDGES))]
    digits, shape = sum(map(str.isdecimal, word)), "".join(runs)
    if len(shape) > 64:  # names stay short, however long the word
        shape = blake2b(shape.encode("utf-8", "replace"), digest_size=16).hexdigest()
    return ("shape=" + shape, f"digits={min(digits, 20)}", f"length={min(len(word) // 4, 8)}",
            f"at={'@' in word}", f"dots={min(word.count('.'), 4)}", f"first={word[0] if not word[0].isalnum() else ''}")


def marked_stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that each hold a digit or @, as places in the text."""
    stretches, at = [], 0
    found = _MARKED.search(text)
    last_end = -1
    while found:
        start = found.start()
        while start > at and text[start - 1] not in _SPACES:
            start -= 1
        word = _WORD.match(text, start)
        if last_end >= 0 and not text[last_end:start].strip(_SPACES):
            stretches[-1].append(word.span())
        else:
            stretches.append([word.span()])
        last_end = at = word.end()
        found = _MARKED.search(text, at)
    return stretches


@dataclass(frozen=True)
class TaggingModel:
    """A linear-chain conditional random field; tag 0 is no personal data, tag k + 1 is KINDS[k]."""

    features: dict[str, int]
    emissions: np.ndarray   # (feature, tag)
    transitions: np.ndarray  # (from tag, to tag)

    def scores(self, words: list[str]) -> np.ndarray:
        known = [[self.features[f] for f in shape_features(w) if f in self.features] for w in words]
        return np.stack([self.emissions[k].sum(0) for k in known]) if known else np.empty((0, len(KINDS) + 1))


def _padded(sequences: list[np.ndarray], fill: float = 0.0) -> np.ndarray:
    out = np.full((len(sequences), max(map(len, sequences)), *sequences[0].shape[1:]), fill)
    for i, s in enumerate(sequences):
        out[i, :len(s)] = s
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def train_tagger(sequences: list[tuple[list[list[str]], list[int]]], steps: int = 120, rate: float = 0.3, decay: float = 1e-3) -> TaggingModel:
    """Fit the random field to each word's features and tag by gradient ascent on the log-likelihood."""
    tags = len(KINDS) + 1
    names = {PLAIN: 0}
    for words, _ in sequences:
        for f in chain.from_iterable(words):
            names.setdefault(f, len(names))
    emissions, transitions = np.zeros((len(names), tags)), np.zeros((tags, tags))
    if not sequences:
        emissions[0, 0] = 10.0
        return TaggingModel(names, emissions, transitions)
    lengths = np.array([len(w) for w, _ in sequences])
    steps_in = lengths.max()
    gold = _padded([np.array(t) for _, t in sequences]).astype(int)
    there = np.arange(steps_in) < lengths[:, None]
    uses = [(i, j, names[f]) for i, (words, _) in enumerate(sequences) for j, w in enumerate(words) for f in w]
    row, column, feature = np.array(uses).T
    wanted_e, wanted_t = np.zeros_like(emissions), np.zeros_like(transitions)
    np.add.at(wanted_e, (feature, gold[row, column]), 1)
    np.add.at(wanted_t, (gold[:, :-1][there[:, 1:]], gold[:, 1:][there[:, 1:]]), 1)
    square_e, square_t = np.full_like(emissions, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(steps):
        score = np.zeros((len(sequences), steps_in, tags))
        np.add.at(score, (row, column), emissions[feature])
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, steps_in):
            step = _log_sum(forward[:, t - 1, :, None] + transitions, 1) + score[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        for t in range(steps_in - 2, -1, -1):
            step = _log_sum(transitions + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = _log_sum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * there[:, :, None]
        expected_e, expected_t = np.zeros_like(emissions), np.zeros_like(transitions)
        np.add.at(expected_e, feature, chance[row, column])
        for t in range(1, steps_in):
            pair = forward[:, t - 1, :, None] + transitions + (score[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
            expected_t += (np.exp(pair) * there[:, t, None, None]).sum(0)
        for weights, wanted, expected, square in ((emissions, wanted_e, expected_e, square_e), (transitions, wanted_t, expected_t, square_t)):
            gradient = (wanted - expected) / len(sequences) - decay * weights
            square += gradient ** 2
            weights += rate * gradient / np.sqrt(square)
    return TaggingModel(names, emissions, transitions)


def best_tags(model: TaggingModel, scores: list[np.ndarray]) -> list[np.ndarray]:
    """Viterbi paths of many short word sequences, decoded together by length."""
    out: list[np.ndarray] = [np.empty(0, int)] * len(scores)
    by_length: dict[int, list[int]] = {}
    for i, s in enumerate(scores):
        by_length.setdefault(len(s), []).append(i)
    for length, rows in by_length.items():
        score = np.stack([scores[i] for i in rows])
        best, back = score[:, 0], []
        for t in range(1, length):
            step = best[:, :, None] + model.transitions
            back.append(step.argmax(1))
            best = step.max(1) + score[:, t]
        tag = best.argmax(1)
        path = [tag]
        for arrow in reversed(back):
            tag = arrow[np.arange(len(rows)), tag]
            path.append(tag)
        for i, tags in zip(rows, np.stack(path[::-1], 1), strict=True):
            out[i] = tags
    return out


def labelled_words(text: str, spans: list[Span], most: int = 38) -> Iterable[tuple[list[str], list[int]]]:
    """Word stretches of a text with the tags that labelled spans give them; long stretches come in parts of ``most`` words."""
    for stretch in marked_stretches(text):
        tags = [next((k + 1 for k, a, b in spans if a < end and start < b), 0) for start, end in stretch]
        # A plain word on both sides teaches where personal data ends.
        for at in range(0, len(stretch), most):
            yield ["a", *(text[a:b] for a, b in stretch[at:at + most]), "a"], [0, *tags[at:at + most], 0]


def written_otherwise(kind: int, value: str) -> list[str]:
    """Other common ways to write a card or phone number, which the patterns do not match."""
    digits = "".join(_DIGIT.findall(value))
    if KINDS[kind] == "phone" and len(digits) >= 10:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} {office} {line}"]
    if KINDS[kind] == "card":
        groups = [digits[k:k + 4] for k in range(0, len(digits), 4)]
        return [".".join(groups), "/".join(groups)]
    return []


def fits_kind(kind: int, value: str) -> bool:
    """Whether a span passes the check of its kind, as the patterns' matches do.

    A phone number without a country code has 9 to 12 digits.
    """
    digits = "".join(_DIGIT.findall(value))
    if KINDS[kind] == "email":
        return "@" in value.strip("@")
    if KINDS[kind] == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isdecimal() and p.isascii() and _is_octet(p) for p in parts)
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= (15 if value.startswith("+") else 12) and not re.search(r"[^0-9 ()+./-]", value)


def label_by_patterns(docs: DataFrame, most_docs: int = 3000) -> DataFrame:
    """A small labelled table: about ``most_docs`` documents whose text has a digit or @, and their pattern spans.

    It is stored: a task that finds spans and learns from them would hold two Python
    processes, and Spark keeps each process, with its memory, for later tasks.
    """
    marked = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    labelled = hashed_sample(marked, ["doc_id", "text"], most_docs).select("text", find_patterns(F.col("text")).alias("spans"))
    return stored(labelled, "labelled-texts")


def learn_tagger(labelled: DataFrame, most_stretches: int = 6000) -> TaggingModel:
    """Train on a small table of texts and their spans (array of kind, start, end).

    Only the features of words with a digit or @ leave the executors, of at most
    ``most_stretches`` runs of such words, drawn by a hash.
    """

    @F.arrow_udf("array<struct<words:array<array<string>>,tags:array<int>>>")
    def stretches(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            own = [(KINDS.index(x["kind"]), x["start"], x["end"]) for x in own or ()]
            found = list(labelled_words(text or "", own))
            for kind, start, end in own:
                for form in written_otherwise(kind, text[start:end]):
                    found += labelled_words(form, [(kind, 0, len(form))])
            out.append([{"words": list(map(shape_features, words)), "tags": tags} for words, tags in found])
        return pa.array(out, pa.list_(pa.struct([("words", pa.list_(pa.list_(pa.string()))), ("tags", pa.list_(pa.int32()))])))

    rows = labelled.select(F.xxhash64("text").alias("text"), F.posexplode(stretches("text", "spans")).alias("place", "stretch"))
    rows = rows.orderBy(F.xxhash64("text", "place")).limit(most_stretches)
    return train_tagger([(r["stretch"]["words"], r["stretch"]["tags"]) for r in rows.collect()])


def all_spans(texts: list[str], model: TaggingModel) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, spans the model adds) of each text.

    A word without a digit or @ is never personal data on its own, so every
    stretch of other words between two such words is decoded by itself.
    """
    base = [pattern_spans(t) for t in texts]
    places, scores = [], []
    plain = model.scores(["a"])
    for i, text in enumerate(texts):
        for stretch in marked_stretches(text):
            places.append((i, stretch))
            scores.append(np.concatenate([plain, model.scores([text[a:b] for a, b in stretch]), plain]))
    added: list[list[Span]] = [[] for _ in texts]
    for (i, stretch), tags in zip(places, best_tags(model, scores), strict=True):
        text, last, run = texts[i], 0, []
        # A run of words with one tag ends at a pattern's match, and after a comma or semicolon.
        for (start, end), tag in [*zip(stretch, tags[1:-1].tolist(), strict=True), ((0, 0), 0)]:
            if any(a < end and start < b for _, a, b in base[i]):
                tag = 0
            if run and (tag != last or text[run[-1] - 1] in ",;"):
                first, stop = run[0], run[-1]
                while first < stop and text[first] in _EDGES and not (text[first] == "(" and ")" in text[first:stop]):
                    first += 1
                while stop > first and text[stop - 1] in _EDGES:
                    stop -= 1
                if fits_kind(last - 1, text[first:stop]):
                    added[i].append((last - 1, first, stop))
                run = []
            if tag:
                run += [start, end]
            last = tag
    return list(zip(base, added, strict=True))


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_MASKED_BYTES = 1 << 21


def _span_rows(spans: Iterable[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_patterns(text: Column) -> Column:
    """Spans of the fixed patterns in each text; a null text has none."""

    @F.arrow_udf(_SPANS)
    def find(column: pa.Array) -> pa.Array:
        return pa.array([_span_rows(pattern_spans(t or "")) for t in column.to_pylist()], _SPAN_TYPE)

    return find(text)


def find_personal_data(text: Column, model: TaggingModel) -> Column:
    """A struct (matched, added) of spans by kind and start: the patterns' and the model's."""

    @F.arrow_udf(f"matched {_SPANS}, added {_SPANS}")
    def find(column: pa.Array) -> pa.Array:
        found = all_spans([t or "" for t in column.to_pylist()], model)
        parts = [pa.array([_span_rows(f[k]) for f in found], _SPAN_TYPE) for k in (0, 1)]
        return pa.StructArray.from_arrays(parts, ["matched", "added"])

    return find(text)


def mask(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def masked_texts(column: pa.Array, model: TaggingModel) -> pa.Array:
    """The texts with all personal data masked; only a few at a time are Python objects."""
    out = [pa.array([], pa.string())]
    for first, last in chunks(text_buffer(column)[1], _MASKED_BYTES):
        texts = column.slice(first, last - first).to_pylist()
        found = all_spans([t or "" for t in texts], model)
        out.append(pa.array([t and mask(t, chain(*f)) for t, f in zip(texts, found, strict=True)], pa.string()))
    return pa.concat_arrays(out)


def mask_personal_data(text: Column, model: TaggingModel) -> Column:
    """The text with all personal data masked; null stays null."""

    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        return masked_texts(column, model)

    return masked(text)


def mask_documents(docs: DataFrame, model: TaggingModel) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` counted again."""
    docs = docs.withColumn("text", mask_personal_data(F.col("text"), model))
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs
