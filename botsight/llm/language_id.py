"""Language of whole texts: known words first, then ever shorter letter groups.

A word seen in training adds its log frequency in each language.  A word not
seen adds the mean log frequency of its longest known letter groups (five
bytes, else four, down to one).  The best sum names the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import Words, find, spread, words_of

UNDETERMINED = "und"
LONGEST_GROUP = 5
# Words are runs of letters; every byte of a letter outside ASCII is 0x80 or more.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 4


@dataclass(frozen=True)
class LanguageModel:
    """Sorted hashes of words (size 0) and letter groups with their log frequencies per language."""

    languages: list[str]
    hashes: dict[int, np.ndarray]
    log_frequencies: dict[int, np.ndarray]


def _letter_groups(words: Words, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the groups of ``size`` bytes in some words, and how many each word has."""
    counts = np.maximum(words.ends[which] - words.starts[which] - size + 1, 0)
    starts = spread(words.starts[which], counts)
    return words.hash_ranges(starts, starts + size), counts


def learn_languages(labelled: DataFrame, docs_per_language: int = 1500, smoothing: float = 0.5) -> LanguageModel:
    """Count words and letter groups per language.

    ``labelled`` has doc_id, text and lang; rows with a null text or lang are
    left out.  At most about ``docs_per_language`` documents of each language
    are read, chosen by a hash of doc_id and text, so that the model's size does not grow
    with the corpus.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1e6
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])])
    sample = labelled.where(draw < shares[F.col("lang")])

    def count(batches):
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch["lang"].to_pylist()])
            for first, last, _, words in words_of(batch["text"], _LETTERS):
                of_word = np.repeat(lang[first:last], words.counts)
                every = np.arange(len(words.hashes))
                for size in range(LONGEST_GROUP + 1):
                    hashes, n = (words.hashes, 1) if size == 0 else _letter_groups(words, every, size)
                    for k in np.unique(lang[first:last]):
                        found, counts = np.unique(hashes[np.repeat(of_word, n) == k], return_counts=True)
                        yield pa.RecordBatch.from_pydict({
                            "size": pa.array(np.full(len(found), size, np.int32)), "lang": pa.array(np.full(len(found), k, np.int32)),
                            "hash": pa.array(found.view(np.int64)), "n": pa.array(counts.astype(np.int64))})

    counted = sample.mapInArrow(count, "size int, lang int, hash long, n long")
    table = counted.groupBy("size", "lang", "hash").agg(F.sum("n").alias("n")).toArrow()
    size, lang, hashes, n = (table[c].to_numpy() for c in ("size", "lang", "hash", "n"))
    keys, logs = {}, {}
    for s in range(LONGEST_GROUP + 1):
        own = size == s
        keys[s], row = np.unique(hashes[own].view(np.uint64), return_inverse=True)
        counts = np.zeros((len(keys[s]), len(languages)))
        counts[row, lang[own]] = n[own]
        logs[s] = np.log((counts + smoothing) / (counts.sum(0) + smoothing * (len(keys[s]) + 1)))
    return LanguageModel(languages, keys, logs)


def _word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Log frequencies (word, language); zeros for words of which nothing is known."""
    at = find(model.hashes[0], words.hashes)
    scores = np.where((at >= 0)[:, None], model.log_frequencies[0][at], 0.0)
    unseen = np.flatnonzero(at < 0)
    for size in range(LONGEST_GROUP, 0, -1):
        if not len(unseen):
            break
        hashes, counts = _letter_groups(words, unseen, size)
        at = find(model.hashes[size], hashes)
        known, word = at >= 0, np.repeat(np.arange(len(unseen)), counts)
        n = np.bincount(word[known], minlength=len(unseen))
        for k in range(len(model.languages)):
            sums = np.bincount(word[known], model.log_frequencies[size][at[known], k], len(unseen))
            scores[unseen, k] = sums / np.maximum(n, 1)
        unseen = unseen[n == 0]
    return scores


def identify_language(text: Column, model: LanguageModel, spark, least_known: float = 0.0, from_words: int = 10) -> Column:
    """A struct (lang, score) for each text.

    ``lang`` is one of the model's languages, or ``und`` with score 0 for a
    null text, one without a letter, or a model without languages.  ``score``
    is the language's share of the probability, from 0 to 1.  Texts of at least
    ``from_words`` words of which a share below ``least_known`` was seen in training are ``und`` too.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        model = shared.value
        langs, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        for first, last, part, words in words_of(column, _LETTERS) if model.languages else ():
            of_word = _word_scores(model, words)
            judged = words.counts > 0
            if least_known:
                known = np.diff(np.append(0, np.cumsum(find(model.hashes[0], words.hashes) >= 0))[words.bounds])
                judged &= (words.counts < from_words) | (known >= least_known * words.counts)
            sums = np.stack([np.bincount(np.repeat(np.arange(last - first), words.counts), of_word[:, k], last - first)
                             for k in range(len(model.languages))], axis=1)
            shares = np.exp(sums - sums.max(1, keepdims=True))
            shares /= shares.sum(1, keepdims=True)
            ascii_letters = np.concatenate([[0], np.cumsum((part < 0x80) & (_LETTERS[part] > 0))])
            plain = np.diff(ascii_letters[np.concatenate([words.starts, [len(part)]])[words.bounds]])
            for i in np.flatnonzero(judged):
                if plain[i] > 0 or any(map(str.isalpha, column[first + int(i)].as_py())):
                    best = int(shares[i].argmax())
                    langs[first + i], scores[first + i] = model.languages[best], shares[i, best]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, least_known: float = 0.1, from_words: int = 10) -> DataFrame:
    """The documents whose text is in one of the model's languages; all columns stay.

    A text of at least ``from_words`` words must also have a share of ``least_known`` words that
    were seen in training: other languages and strings of random letters have hardly any.
    A model without languages cannot tell, so it keeps every document.
    """
    if not model.languages:
        return docs
    found = identify_language(F.col("text"), model, docs.sparkSession, least_known, from_words)
    return docs.where(found.getField("score") >= least_score)
