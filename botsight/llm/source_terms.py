"""How the sources of a language differ in the terms they use.

Tasks count the terms of many texts at once, by language and source.  Sums of these counts by source, and
by language, give every term's share of each, in whole numbers.  Sources are then compared in pairs: blocks of terms meet blocks of sources, and a term that neither of a pair uses is
accounted for without being looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .text import Words, chunks, lower, mix, spread, text_buffer

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Terms are runs of letters and of anything outside ASCII.
_TERM_KINDS = np.zeros(256, np.uint8)
_TERM_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 4
_COUNTED_BYTES = 1 << 23  # of text, for each set of counts


@dataclass(frozen=True)
class Blocks:
    """About how many terms, and how many sources on each side, one task compares."""

    terms: int = 4096
    sources: int = 256


def _counts(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(group, term, occurrences, documents) for the terms of some texts, each of which belongs to a group."""
    found = []
    for first, last in chunks(offsets):
        words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1], _TERM_KINDS)
        text = np.repeat(np.arange(first, last), words.counts)
        _, at, n = np.unique(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
        found.append((words.hashes[at], group[text[at]], n, words.starts[at] + offsets[first], (words.ends - words.starts)[at]))
    hashes, groups, n, starts, lengths = (np.concatenate(x) for x in zip(*found, strict=True))
    _, at, same = np.unique(hashes ^ mix(groups.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True)
    letters = lower(data[spread(starts[at], lengths[at])])
    ends = np.append(0, np.cumsum(lengths[at]))
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())
    return groups[at], terms, np.bincount(same, n, len(at)).astype(np.int64), np.bincount(same, minlength=len(at))


def _count_batches(batches):
    for batch in batches:
        lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        data, offsets = text_buffer(batch["text"])
        for first, last in chunks(offsets, _COUNTED_BYTES):
            own, terms, n, documents = _counts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], group[first:last])
            of_lang, of_source = np.divmod(own, len(source.dictionary))
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(of_lang)), source.dictionary.take(pa.array(of_source)), terms, pa.array(n), pa.array(documents)],
                                             ["lang", "source", "term", "n", "documents"])


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of n in total over so many terms, in billionths and rounded down, plus one."""
    return F.expr(f"1 + cast({SCALE} as decimal(20, 0)) * ({n} + {SMOOTHING}) div ({total} + {SMOOTHING} * {terms})")


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n) of the terms that at least ``least_documents`` documents of the language hold.

    ``docs`` has text, lang and source without nulls.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count_batches, "lang string, source string, term string, n long, documents long")
    counted = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "all-term-counts")
    frequent = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    return counted.join(frequent, ["lang", "term"], "left_semi").select("lang", "source", "term", "n")


def _pair_sums(cells: DataFrame, block_sources: int) -> DataFrame:
    """(lang, a, b, terms, value): differences of two sources' shares, summed over the terms of one block.

    ``cells``: lang, blocks left and right of sources, block of terms, source number, term and share.  A
    source's row without a term gives the share of terms it does not use.
    """

    def differences(table: pa.Table) -> pa.Table:
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        numbers, source = np.unique(table["number"].to_numpy(), return_inverse=True)
        coded = table["term"].combine_chunks().dictionary_encode()
        term = coded.indices.to_numpy(zero_copy_only=False)
        shares, bare = table["share"].to_numpy(), np.isnan(term) if coded.null_count else np.zeros(len(term), bool)
        matrix = np.zeros((len(numbers), len(coded.dictionary)), np.int64)
        matrix[source[bare]] = shares[bare, None]
        matrix[source[~bare], term[~bare].astype(np.int64)] = shares[~bare]
        rows, columns = (np.flatnonzero(numbers // block_sources == block) for block in (left, right))
        values = np.stack([np.abs(matrix[columns] - matrix[row]).sum(1) for row in rows])
        a, b, values = np.repeat(numbers[rows], len(columns)), np.tile(numbers[columns], len(rows)), values.ravel()
        if left != right:
            a, b, values = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(values, 2)
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "a": a, "b": b,
                         "terms": np.full(len(a), matrix.shape[1], np.int64), "value": values})

    return cells.groupBy("lang", "left", "right", "part").applyInArrow(differences, "lang string, a long, b long, terms long, value long")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, blocks: Blocks = Blocks()) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source lies from the others of its language, and by which terms.

    Part ``pair`` ranks the other sources by the summed differences of all kept terms' shares; part ``term`` the
    ``top`` terms whose share exceeds the language's.  Shares are in billionths, and ties go to the lesser item.
    Null values of text, lang and source are empty strings; a source without terms is compared too.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs, least_documents), "term-counts")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = docs.groupBy("lang", "source").count().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    sources = stored(sources.select("lang", "source", "total", "terms", "lang_total", number.alias("number"),
                                    F.when(F.col("terms") > 0, share("0L", "total", "terms")).alias("unused")), "sources")

    of_source = counts.join(sources, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))
    above = of_source.join(in_lang, ["lang", "term"]).withColumn("value", F.col("share") - share("lang_n", "lang_total", "terms")).where("value > 0")
    by_term = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    parts = F.ceil(F.col("terms") / blocks.terms).cast("int")
    cells = of_source.select("lang", "number", "term", "share", F.pmod(F.xxhash64("term"), parts).cast("int").alias("part"))
    bare = sources.where("terms > 0").select("lang", "number", F.lit(None).cast("string").alias("term"), F.col("unused").alias("share"),
                                             F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    last = sources.groupBy("lang").agg(F.floor(F.max("number") / blocks.sources).alias("last"))
    own = F.floor(F.col("number") / blocks.sources)
    cells = cells.unionByName(bare).join(last, "lang").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    cells = cells.select("lang", F.least(own, "other").alias("left"), F.greatest(own, "other").alias("right"), "part", "number", "term", "share")
    sums = _pair_sums(cells, blocks.sources).groupBy("lang", "a", "b").agg(F.sum("terms").alias("met"), F.sum("value").alias("value"))
    a = sources.select("lang", "source", "terms", F.col("number").alias("a"), F.col("unused").alias("unused_a"))
    b = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("unused").alias("unused_b"))
    rest = (F.col("terms") - F.col("met")) * F.abs(F.col("unused_a") - F.col("unused_b"))
    by_pair = a.join(b, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    by_pair = by_pair.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(F.col("value") + rest, F.lit(0)).cast("long").alias("value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(by_value)) for part in (by_pair, by_term)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))
