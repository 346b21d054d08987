"""Near-duplicate embeddings: binary codes to find candidates, cosines to confirm them.

A rotation learned by iterative quantisation turns vectors into balanced
binary codes, so that near vectors differ in few bits.  Each code is cut into
parts, one Hamming table for each.  Vectors that agree in a part are
candidates; their original vectors decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, group_bounds, in_groups, spanning_links
from .tables import hashed_sample, stored
from .vectors import matrix, usable, width_of

CODE_BITS = 64
TABLES = 7
# Buckets with more vectors are compared in blocks of about this size.
BLOCK_ROWS = 2_000


@dataclass(frozen=True)
class Quantiser:
    """Centre and rotated main directions of the vectors; code bits are signs."""

    centre: np.ndarray
    directions: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A code of 64 bits for each vector; unused bits are 0."""
        bits = np.zeros((len(vectors), CODE_BITS), np.uint8)
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        bits[:, :self.directions.shape[1]] = (vectors / length - self.centre) @ self.directions > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def learn_quantiser(vectors: np.ndarray, rounds: int = 40) -> Quantiser:
    """Rotate the main directions so that signs lose the least, by turns of signs and rotation."""
    width = vectors.shape[1]
    if not len(vectors):
        return Quantiser(np.zeros(width), np.zeros((width, min(width, CODE_BITS))))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centre = vectors.mean(0)
    _, main = np.linalg.eigh(np.cov(vectors - centre, rowvar=False).reshape(width, width) if len(vectors) > 1 else np.eye(width))
    main = main[:, ::-1][:, :CODE_BITS]
    projected = (vectors - centre) @ main
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return Quantiser(centre, main @ rotation)


def part_masks() -> np.ndarray:
    """The bits of a code that each table looks at."""
    edges = np.linspace(0, CODE_BITS, TABLES + 1).astype(int)
    return np.array([((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)], np.uint64)


def _found_links(buckets: DataFrame, width: int, cosine: float) -> DataFrame:
    """For each set of equal vectors: links that connect it, and how many vectors it links with.

    A pair that shares several tables is counted in the first of them.  Rows
    are (a, b, 0) for a link and (a, a, n) for a count.
    """
    masks, key = part_masks(), ["bucket", "block", "other"]

    def link(batches):
        for table in in_groups(batches, key, 4_000):
            vectors = matrix(table["vector"], width)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            ids, codes, copies, part, own = (table[c].to_numpy() for c in ("set_id", "code", "copies", "part", "own_block"))
            codes, bounds, out = codes.view(np.uint64), group_bounds(*(table[k].to_numpy() for k in key)), []
            for lo, hi in zip(bounds[:-1][np.diff(bounds) > 1].tolist(), bounds[1:][np.diff(bounds) > 1].tolist(), strict=True):
                near = vectors[lo:hi] @ vectors[lo:hi].T >= cosine
                np.fill_diagonal(near, False)
                if table["block"][lo].as_py() != table["other"][lo].as_py():
                    near &= own[lo:hi, None] != own[lo:hi]
                if not near.any():
                    continue
                out += [(ids[lo + a], ids[lo + b], 0) for a, b in spanning_links(hi - lo, lambda i, others, near=near: near[i, others])]
                differ = codes[lo:hi, None] ^ codes[lo:hi]
                for mask in masks[:part[lo]]:
                    near &= (differ & mask) != 0
                counts = near @ copies[lo:hi]
                out += [(ids[lo + i], ids[lo + i], counts[i]) for i in np.flatnonzero(counts)]
            a, b, n = np.array(out, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])

    return buckets.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a long, b long, n long")


def vector_duplicates(vectors: DataFrame, cosine: float = 0.98, sample_rows: int = 20_000) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding, label).

    Only vectors of equal label are compared.  Rows with a null label, or a
    vector that is null, zero or has components that are null or not finite,
    link with nothing.  Equal vectors always link.  The rotation is learned
    from about ``sample_rows`` vectors; all are searched.
    """
    label, vector = F.col("label"), F.col("embedding")
    takes_part = usable(vector) & label.isNotNull() & F.exists(vector, lambda x: x != 0)
    vectors = vectors.select("vec_id", F.when(takes_part, F.xxhash64("label", "embedding")).alias("set_id"), "label", "embedding")
    sets = vectors.where("set_id is not null").groupBy("set_id").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector"))
    sets = stored(sets, "distinct-vectors")
    width = width_of(sets, "vector")
    sample = hashed_sample(sets, ["set_id"], sample_rows).select("vector").toArrow()
    quantiser = learn_quantiser(matrix(sample["vector"], width))

    @F.arrow_udf("long")
    def code(column: pa.Array) -> pa.Array:
        return pa.array(quantiser.codes(matrix(column, width)).view(np.int64))

    masks = part_masks().view(np.int64).tolist()
    parts = F.array(*[F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks)])
    coded = stored(sets.select("set_id", "copies", "label", "vector", code("vector").alias("code")), "codes")
    buckets = coded.select("set_id", "copies", "label", "vector", "code", F.explode(parts).alias("p"))
    buckets = buckets.select("set_id", "copies", "vector", "code", "p.part", F.xxhash64("label", "p.part", "p.bits").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    buckets = buckets.join(sizes, "bucket").withColumn("own_block", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int"))
    meets = buckets.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = meets.withColumns({"block": F.least("own_block", "partner"), "other": F.greatest("own_block", "partner")})
    found = stored(_found_links(meets.drop("blocks", "partner"), width, cosine), "vector-links")
    components = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "set_id")
    counts = found.where("a = b").groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n"))
    named = sets.join(components, "set_id", "left").join(counts, "set_id", "left")
    named = named.select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    named = stored(named, "named-vectors")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = named.join(least, "component").select("set_id", "n_links", "component_id")
    result = vectors.select("vec_id", "set_id").join(of_set, "set_id", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"), F.col("vec_id").eqNullSafe(component_id).alias("kept"))
