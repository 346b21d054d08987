"""Actor-days played almost exactly like a flagged one, by a locality-sensitive hash join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import SPLIT_SEED
from ..session import shared_dir

MIN_SIMILARITY = 0.9
# Two vectors at similarity 0.9 lie on the same side of a random plane with probability
# 0.856, and so share one of 32 tables of 16 planes with 0.94; at 0.95 with 0.998.
# Vectors at similarity 0.2 share one with 0.005.
TABLES = 32
PLANES = 16
# About how many flagged and how many other rows of a bucket are compared at once.
BLOCK_ROWS = 20_000
KEY = ["actor_id", "day"]


def with_buckets(rows: DataFrame, width: int, tables: int = TABLES, planes: int = PLANES) -> DataFrame:
    """Adds ``buckets``, one a table: on which sides of the table's planes a row's ``features`` lie."""
    # Buckets wider than any unit vector leave just the two sides of each plane.
    sides = BucketedRandomProjectionLSH(inputCol="_vector", outputCol="_sides", numHashTables=tables * planes, bucketLength=4.0, seed=SPLIT_SEED)
    model = sides.fit(rows.sparkSession.createDataFrame([(Vectors.dense([0.0] * width),)], ["_vector"]))
    hashed = model.transform(rows.withColumn("_vector", array_to_vector("features")))
    keys = [F.xxhash64(F.lit(t), F.slice("_sides", t * planes + 1, planes)) for t in range(tables)]
    return hashed.withColumn("buckets", F.array(*keys)).drop("_vector", "_sides")


def in_blocks(rows: DataFrame, width: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows once for each bucket that flagged and other rows share, with the used slots of their features.

    Rows with equal ``bucket, block, flagged_block`` are to be compared. Only buckets of more than
    ``block_rows`` rows of a kind have several blocks, and list the other kind's rows once for each.
    """
    slots = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get("features", i) != 0).cast("array<smallint>")
    kept = [*KEY, "is_flagged", "slots", "values"]
    used = with_buckets(rows, width).withColumns({"slots": slots, "values": F.filter("features", lambda x: x != 0)}).select(*kept, "buckets").checkpoint()
    listed = used.select(*kept, F.explode("buckets").alias("bucket"))
    sizes = listed.groupBy("bucket").agg(F.ceil(F.count_if(~F.col("is_flagged")) / block_rows).alias("blocks"),
                                         F.ceil(F.count_if("is_flagged") / block_rows).alias("flagged_blocks"))
    shared = listed.join(sizes.where("blocks > 0 AND flagged_blocks > 0"), "bucket")
    own = F.pmod(F.xxhash64(*KEY), F.when(F.col("is_flagged"), F.col("flagged_blocks")).otherwise(F.col("blocks")))
    others = F.when(F.col("is_flagged"), F.col("blocks")).otherwise(F.col("flagged_blocks"))
    dealt = shared.select(*kept, "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
    return dealt.select(*kept, "bucket", F.when(F.col("is_flagged"), F.col("other")).otherwise(F.col("own")).alias("block"),
                        F.when(F.col("is_flagged"), F.col("own")).otherwise(F.col("other")).alias("flagged_block"))


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The features of some rows from their used slots."""
    slots, values = (rows[name].combine_chunks() for name in ("slots", "values"))
    matrix = np.zeros((len(rows), width))
    matrix[np.repeat(np.arange(len(rows)), slots.value_lengths().to_numpy()), slots.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def _nearest(a: np.ndarray, b: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``a``: a row of ``b``, their product, and whether ``b``'s last row was near enough to end the search."""
    if not len(b):
        return np.zeros(len(a), np.int64), np.full(len(a), -np.inf), np.zeros(len(a), bool)
    match, best = np.full(len(a), len(b) - 1), np.cumsum(a * b[-1], axis=1)[:, -1]
    settled = best >= enough
    rest = np.flatnonzero(~settled)
    a = a[rest]
    for first in range(0, len(b) if len(rest) else 0, 256):
        products = a @ b[first:first + 256].T
        at = products.argmax(axis=1)
        found = products[np.arange(len(rest)), at]
        better = found > best[rest]
        match[rest[better]], best[rest[better]] = first + at[better], found[better]
    return match, best, settled


def flagged_lookalikes(rows: DataFrame, width: int, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Unflagged actor-days with a flagged one of at least ``min_similarity``, which is named.

    ``rows`` have ``actor_id, day, is_flagged`` and unit-length ``features`` of ``width``.
    The rows of a bucket are compared where they meet, so pairs of rows are never stored or sent.
    Each unflagged row first meets one flagged row of the bucket, which settles large groups
    of equal play; only rows without a match there go on to all flagged rows of the bucket.
    """
    shared_dir(rows.sparkSession)

    def compare(block: pa.Table) -> pa.Table:
        others = block.filter(pc.invert(block["is_flagged"]))
        flagged = block.filter(block["is_flagged"]).sort_by([(name, "descending") for name in KEY])
        a, b = _matrix(others, width), _matrix(flagged, width)
        match, best, settled = _nearest(a, b, min_similarity)
        near = np.flatnonzero(best >= min_similarity - 1e-9)
        match = match[near]
        similarity = np.cumsum(a[near] * b[match], axis=1)[:, -1]
        columns = [*others.select(KEY).take(near).columns, pa.array(settled[near]), pa.array(similarity), *flagged.select(KEY).take(match).columns]
        return pa.table(columns, [*KEY, "settled", "similarity", "flagged_actor_id", "flagged_day"])

    blocks = in_blocks(rows, width).groupBy("bucket", "block", "flagged_block")
    matches = blocks.applyInArrow(compare, "actor_id string, day date, settled boolean, similarity double, flagged_actor_id string, flagged_day date")
    best = F.max(F.struct("settled", "similarity", "flagged_actor_id", "flagged_day")).alias("best")
    found = matches.where(F.col("similarity") >= min_similarity).groupBy(*KEY).agg(best)
    return found.select(*KEY, "best.flagged_actor_id", "best.flagged_day", "best.similarity")
