"""Dropping lines that repeat across documents.

1. Every line of enough characters becomes a 128-bit hash of its key, the document's id and the
   line's place; texts stay where they are.
2. The hashes are range-partitioned and sorted, by document and place within a hash.  One stream
   over each partition then sees the first document of every hash before all later ones.  A hash
   that very many documents share covers several partitions; the last hash of each partition, one
   row apiece, tells the next partitions who was first.
3. Each document that loses lines gets a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import group_bounds
from .tables import stored, unused_name

LEAST_CHARACTERS = 10
_ROW_KEY = ("doc_id", "text")


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip().lower()


def line_hashes(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """(high, low, doc_id, line, row_key) of each line whose key has at least ``least`` code points."""

    def hashes(batches):
        for batch in batches:
            keys, rows, lines = [], [], []
            for i, text in enumerate(batch["text"].cast(pa.large_binary())):
                for at, line in enumerate(text.as_py().split(b"\n")):
                    key = line_key(line)
                    # A code point has at most four bytes, so long keys need no counting.
                    if len(key) >= 4 * least or len(key) >= least and len(key.decode()) >= least:
                        keys.append(blake2b(key, digest_size=16).digest())
                        rows.append(i)
                        lines.append(at)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            of_row = batch.select(["doc_id", "row_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), of_row["doc_id"], pa.array(lines, pa.int32()), of_row["row_key"]],
                ["high", "low", "doc_id", "line", "row_key"])

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    texts = texts.select(F.col("doc_id").cast("long"), "text", F.xxhash64(*_ROW_KEY).alias("row_key"))
    return texts.mapInArrow(hashes, "high long, low long, doc_id long, line int, row_key long")


def _later_lines(batches):
    """Lines that are not their hash's first document's, from sorted rows.

    Rows of the partition's first hash and its first document are ``open``: an earlier partition may
    hold the hash too.  The last row has no ``line``: the partition's last hash and its first document.
    """
    names = ["high", "low", "doc_id", "line", "row_key"]
    last, opening = None, None
    for batch in batches:
        if not len(batch):
            continue
        high, low, doc, line, row_key = (batch[name].to_numpy() for name in names)
        bounds = group_bounds(high, low)
        firsts = doc[bounds[:-1]]
        if last and last[:2] == (high[0], low[0]):
            firsts[0] = last[2]
        opening = opening or (high[0], low[0], doc[0])
        first = np.repeat(firsts, np.diff(bounds))
        is_open = (high == opening[0]) & (low == opening[1]) & (doc == opening[2])
        last = (high[-1], low[-1], firsts[-1])
        some = np.flatnonzero((doc != first) | is_open)
        yield pa.RecordBatch.from_arrays([*(pa.array(x[some]) for x in (high, low, doc, line, row_key)), pa.array(is_open[some])], [*names, "open"])
    if last:
        yield pa.RecordBatch.from_arrays([*(pa.array([x], pa.int64()) for x in last), pa.array([None], pa.int32()), pa.array([None], pa.int64()), pa.array([False])], [*names, "open"])


def line_bitmaps(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """(row_key, keep) of the rows of ``docs`` (doc_id: integer, text) that lose lines.

    Lines with equal keys found in several documents stay in the one of least id only, as often as
    it has them.  Rows that repeat an id are one document; rows without an id are left out, and keep all.
    ``row_key`` is the hash of id and text; ``keep`` is a zlib-compressed bitmap up to the last dropped line.
    """
    order = ["high", "low", "doc_id", "line"]
    lines = line_hashes(docs, least).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(lines.mapInArrow(_later_lines, "high long, low long, doc_id long, line int, row_key long, open boolean"), "repeated-lines")
    # One row for each partition at most.
    seen = found.where("line is null").groupBy("high", "low").agg(F.min("doc_id").alias("first_doc"))
    later = found.where("line is not null").join(F.broadcast(seen), ["high", "low"], "left").where("not open or first_doc < doc_id")

    @F.arrow_udf("binary")
    def bitmap(dropped: pa.Array) -> pa.Array:
        out = []
        for lines in dropped:
            lines = lines.values.to_numpy()
            keep = np.ones((lines.max() // 8 + 1) * 8, bool)  # whole bytes: spare bits keep lines that are not there
            keep[lines] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return later.groupBy("row_key").agg(F.collect_list("line").alias("dropped")).select("row_key", bitmap("dropped").alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """A struct (text, n_lines, n_dropped): the text's lines that its bitmap keeps, all without one."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out, sizes, dropped = [], np.ones(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, (text, packed) in enumerate(zip(texts, bitmaps, strict=True)):
            text, packed = text.as_py(), packed.as_py()
            if text is not None:
                sizes[i] += text.count("\n")
            if text is not None and packed is not None:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))
                dropped[i] = (keep == 0).sum()
                text = "\n".join(line for line, stays in zip_longest(text.split("\n"), keep[:sizes[i]].tolist(), fillvalue=1) if stays)
            out.append(text)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(sizes), pa.array(dropped)], ["text", "n_lines", "n_dropped"])

    return apply(text, keep)


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, and (n_lines, n_dropped) in the struct ``lines``.

    All other columns stay; one named ``lines`` is replaced.  A null text stays null and counts as one empty line.
    """
    key, keep, kept = (unused_name(docs, name) for name in ("row_key", "keep", "kept"))
    bitmaps = line_bitmaps(docs, least).select(F.col("row_key").alias(key), F.col("keep").alias(keep))
    rows = docs.withColumn(key, F.xxhash64(*_ROW_KEY)).join(bitmaps, key, "left")
    rows = rows.withColumn(kept, kept_lines(F.col("text"), F.col(keep)))
    counts = F.struct(F.col(kept)["n_lines"].alias("n_lines"), F.col(kept)["n_dropped"].alias("n_dropped"))
    return rows.withColumns({"text": F.col(kept)["text"], "lines": counts}).drop(key, keep, kept)
