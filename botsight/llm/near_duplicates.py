"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets are one set from here on, so copies cost nothing further.
2. MinHash samples of each set are banded into buckets.  The same samples,
   folded into a parity bitmap (an odd sketch), estimate high similarities
   from the bits in which two bitmaps differ, and so confirm candidates
   within a bucket without their texts.
3. The texts of candidate clusters meet once, and links are confirmed on the full sets.
4. Confirmed links form components.

A pair at similarity 0.75 shares no bucket with a chance of about 1 in 10 billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, group_bounds, in_groups, spanning_links
from .tables import stored, unused_name
from .text import mix, spread, words_of

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SAMPLES, SKETCH_BITS = 128, 256
BANDS, BAND_SAMPLES = 42, 3
# A cluster whose sets hold more shingles than this together is compared in blocks.
BLOCK_SHINGLES = 4_000_000
# A bucket of more sets than this is compared in blocks.
BUCKET_SETS = 100_000
_SKETCHED = ["set_id", "s0", "s1", "s2", "s3"]
_MEETING = ["cluster", "block", "guests"]  # what names a group of sets that are compared
# Two random odd factors for each hash function; related ones would make samples of small sets fail together.
_FACTORS = np.random.default_rng(20160405).integers(0, 2**32, (2, SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; one without words, or null, has none.
    """
    for first, last, _, words in words_of(column):
        hashes = words.hashes
        whole = max(len(hashes) - size + 1, 0)
        shingles = np.zeros(whole, np.uint64)
        for k in range(size):
            shingles += hashes[k:k + whole] * _WEIGHTS[k]
        shingles = mix(shingles)
        for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if hi - lo >= size:
                yield np.unique(shingles[lo:hi - size + 1])
            elif hi > lo:
                yield mix(np.array([(hashes[lo:hi] * _WEIGHTS[:hi - lo]).sum() + np.uint64(hi - lo)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The least value of each of SAMPLES hash functions over a non-empty set of 64-bit hashes."""
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 8192):
        least = np.minimum(least, (_FACTORS[0] * low[at:at + 8192] + _FACTORS[1] * high[at:at + 8192]).min(1))
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps (four 64-bit words) of MinHash samples, one row per set."""
    bit = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    row = np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount((row + bit.astype(np.int64)).ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def most_different_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of that similarity may differ by chance."""
    differing = SAMPLES * (1 - similarity) + 5 * np.sqrt(SAMPLES * similarity * (1 - similarity))
    half = SKETCH_BITS / 2
    return int(half * (1 - (1 - 1 / half) ** (2 * differing)) + np.sqrt(SKETCH_BITS) / 2)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A bucket key for each band of samples, one row per set."""
    bands = samples[:, :BANDS * BAND_SAMPLES].astype(np.uint64).reshape(-1, BANDS, BAND_SAMPLES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def summarise_sets(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles, set_id, bands and sketch of every document; set_id is null for an empty set."""

    @F.arrow_udf("n_shingles long, set_id long, bands array<long>, sketch array<long>")
    def summarise(column: pa.Array) -> pa.Array:
        sizes, ids = np.zeros(len(column), np.int64), np.zeros(len(column), np.uint64)
        samples = np.empty((len(column), SAMPLES), np.uint32)
        for i, values in enumerate(shingle_sets(column)):  # one set at a time is in memory
            if len(values):
                sizes[i], ids[i], samples[i] = len(values), mix(mix(values).sum(keepdims=True))[0], min_hashes(values)
        empty = sizes == 0
        samples = samples[~empty]

        def lists(rows: np.ndarray) -> pa.Array:
            ends = np.concatenate([[0], np.cumsum(np.where(empty, 0, rows.shape[1]))]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel().view(np.int64)))

        columns = [pa.array(sizes), pa.array(ids.view(np.int64), mask=empty), lists(band_keys(samples)), lists(odd_sketches(samples))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_id", "bands", "sketch"])

    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), summarise("text").alias("s"))
    return docs.select("doc_id", "row_key", "s.*")


def _different_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which sketches differ; each row is a set id and its sketch."""
    return np.bitwise_count((a[..., 1:] ^ b[..., 1:]).view(np.uint64)).sum(-1)


def _alike(rows: np.ndarray, most: int):
    """A test of one set against others by their sketches."""
    return lambda item, others: _different_bits(rows[others], rows[item]) <= most


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b) links between sets that share a bucket and whose sketches are alike.

    In a bucket, links only connect what is alike; they do not list all pairs.
    A bucket of more than BUCKET_SETS sets is worked through in parts of that
    size.  Its sets outside the largest component then meet all others, in
    blocks, so that no link between two components is missed.
    """
    part_rows, most = BUCKET_SETS, most_different_bits(similarity)

    def link(batches):
        last_bucket, seen = None, None
        for table in in_groups(batches, ["cluster"], part_rows, cut=True):
            rows = np.stack([table[c].to_numpy() for c in _SKETCHED], 1)
            bucket = table["cluster"].to_numpy()
            if last_bucket == bucket[0]:
                rows, bucket = np.concatenate([seen, rows]), np.append(last_bucket, bucket)
                yield pa.RecordBatch.from_arrays([pa.array(bucket[:1]), pa.nulls(1, pa.int64())], ["a", "b"])
            bounds = group_bounds(bucket)
            found, pairs = [], []
            sizes = np.diff(bounds)
            two = bounds[:-1][sizes == 2]
            alike = _different_bits(rows[two], rows[two + 1]) <= most
            found.append(np.stack([rows[two[alike], 0], rows[two[alike] + 1, 0]], 1))
            for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own = rows[start:start + size]
                pairs = list(spanning_links(size, _alike(own, most)))
                if pairs:
                    found.append(own[np.array(pairs), 0])
            # The last bucket may go on in the next part, which then meets the set with the most links here.
            last_bucket, hub = bucket[-1], bounds[-2]
            if sizes[-1] > 2 and pairs:
                hub += np.bincount([a for a, _ in pairs]).argmax()
            seen = rows[hub:hub + 1]
            found = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def link_blocks(batches):
        for table in in_groups(batches, _MEETING, part_rows):
            rows = np.stack([table[c].to_numpy() for c in _SKETCHED], 1)
            bounds = group_bounds(*(table[k].to_numpy() for k in _MEETING))
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                found = np.array(list(spanning_links(hi - lo, _alike(rows[lo:hi], most))), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(rows[lo + found[:, 0], 0]), pa.array(rows[lo + found[:, 1], 0])], ["a", "b"])

    buckets = sets.select(F.explode("bands").alias("cluster"), "set_id", *[F.col("sketch")[k].alias(f"s{k}") for k in range(4)])
    found = buckets.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(link, "a long, b long")
    found = stored(found.distinct(), "candidates")
    links, large = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("cluster"))
    if large.isEmpty():
        return links
    large = stored(buckets.join(large, "cluster"), "large-buckets")
    sizes = large.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("blocks"))
    meetings = _meet_strangers(_in_blocks(large, sizes), links)
    return links.union(meetings.repartition(*_MEETING).sortWithinPartitions(*_MEETING).mapInArrow(link_blocks, "a long, b long"))


def _every_block() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))


def _in_blocks(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets with the number of blocks of their cluster, and their own block."""
    return sets.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))


def _meet_strangers(split: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (cluster, block, guests) in which sets outside their cluster's largest component meet all its sets.

    ``split`` has cluster, blocks, block, set_id and what a comparison needs.
    """
    found = stored(connected_components(links), "components")
    members = split.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    largest = members.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("largest"))
    apart = stored(members.join(largest, "cluster").where("component <> largest").select(*split.columns), "apart")
    hosts = split.join(apart.select("cluster", F.col("block").alias("guests")).distinct(), "cluster")
    return hosts.unionByName(apart.withColumn("guests", F.col("block")).withColumn("block", _every_block()))


def similar(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, percent: int):
    """A test of one set (sorted values from its start on) against others on their full contents."""

    def linked(item: int, others: np.ndarray) -> np.ndarray:
        own = values[starts[item]:starts[item] + sizes[item]]
        hits = np.zeros(len(others), bool)
        near = np.flatnonzero(100 * np.minimum(sizes[others], len(own)) >= percent * np.maximum(sizes[others], len(own)))
        if len(near):
            lengths = sizes[others[near]]
            theirs = values[spread(starts[others[near]], lengths)]
            at = np.searchsorted(own, theirs)
            at[at == len(own)] = 0
            shared = np.add.reduceat((own[at] == theirs).astype(np.int64), np.cumsum(lengths) - lengths)
            hits[near] = 100 * shared >= percent * (lengths + len(own) - shared)
        return hits

    return linked


def confirmed_links(groups: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that hold on the full sets.  ``groups``: cluster, block, guests, set_id and text of sets that meet."""

    def link(batches):
        for table in in_groups(batches, _MEETING, 500):
            ids, found = table["set_id"].to_numpy(), []
            sets = list(shingle_sets(table["text"].combine_chunks()))
            bounds = group_bounds(*(table[k].to_numpy() for k in _MEETING))
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                sizes = np.fromiter(map(len, sets[lo:hi]), np.int64, hi - lo)
                test = similar(np.concatenate(sets[lo:hi]), np.cumsum(sizes) - sizes, sizes, percent)
                found += [(ids[lo + a], ids[lo + b]) for a, b in spanning_links(hi - lo, test)]
            found = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return groups.repartition(*_MEETING).sortWithinPartitions(*_MEETING).mapInArrow(link, "a long, b long")


def _links_in_clusters(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Confirm links within candidate clusters (set_id, row_key, n_shingles, cluster).

    A cluster within BLOCK_SHINGLES meets in one group.  A larger one is split
    into blocks, and one set of each block visits all others, which mostly
    connects the cluster.  Sets outside its largest component then visit every
    block, so that no link between two components is missed.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    text = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    placed = stored(_in_blocks(clusters, sizes).join(text, "row_key").drop("row_key", "n_shingles"), "clustered-texts")
    split = placed.where("blocks > 1")
    visitors = split.groupBy("cluster", "block").agg(F.min("set_id").alias("set_id"))
    visitors = split.join(visitors, ["cluster", "block", "set_id"]).withColumn("block", _every_block())
    groups = placed.unionByName(visitors).withColumn("guests", F.lit(-1))
    links = stored(confirmed_links(groups, percent), "links")
    if split.isEmpty():
        return links
    return links.union(confirmed_links(_meet_strangers(split, links), percent))


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    ``component`` and ``row_key`` identify the group and the row by their texts.

    Documents link when 100 * common shingles >= ``percent`` * all shingles of
    both.  ``component_id`` is the least doc_id reachable by links; ``kept``
    marks the document with that id.  Texts without words, and null texts,
    link with nothing.  Rows that repeat an id are judged by their own texts.
    """
    sets = stored(summarise_sets(docs), "sets")
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min_by(F.struct("row_key", "n_shingles", "bands", "sketch"), "row_key").alias("s"))
    distinct = stored(distinct.select("set_id", "first_doc", "s.*"), "distinct-sets")
    clusters = connected_components(candidate_links(distinct, percent / 100))
    clusters = distinct.select("set_id", "row_key", "n_shingles").join(
        clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "set_id")
    linked = connected_components(_links_in_clusters(docs, clusters, percent)).withColumnRenamed("node", "set_id")
    named = distinct.select("set_id", "first_doc").join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = stored(named, "named-sets")
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_set = named.join(least, "component").select("set_id", "component", "component_id")
    result = sets.select("doc_id", "n_shingles", "set_id", "row_key").join(of_set, "set_id", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"),
                         F.coalesce("component", "row_key").alias("component"), "row_key")


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns stay.

    Rows that repeat both id and text count once.
    """
    kept = near_duplicates(docs, percent).where("kept").groupBy("component").agg(F.min("row_key").alias("row_key"))
    key = unused_name(docs, "row_key")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return rows.join(kept.select(F.col("row_key").alias(key)), key).dropDuplicates([key]).select(*docs.columns)
