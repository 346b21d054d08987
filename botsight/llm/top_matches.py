"""Exact top-k search by inner product with KD-trees.

Vectors are dealt into shards of bounded size.  Each shard's tree splits them
at medians and keeps a tight box around every node.  The largest product a
query can have within a box bounds the node, so nodes are visited best first
until no box can beat the k-th best score so far.  A query starts with one
shard; the k-th score found there goes along to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .vectors import matrix, usable, width_of

SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
LEAF_ROWS = 512


class KdTree:
    """Median splits on the widest side of each box; ``order`` lists the points leaf by leaf."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(points))
        self.low, self.high, self.spans, self.children = [], [], [], []
        if len(points):
            self._build(points, 0, len(points), leaf_rows)
        self.points = points[self.order]

    def _build(self, points: np.ndarray, first: int, last: int, leaf_rows: int) -> int:
        node, own = len(self.spans), self.order[first:last]
        self.low.append(points[own].min(0))
        self.high.append(points[own].max(0))
        self.spans.append((first, last))
        self.children.append(())
        if last - first > leaf_rows:
            middle = (last - first) // 2
            side = int(np.argmax(self.high[node] - self.low[node])) if points.shape[1] else 0
            if points.shape[1]:
                self.order[first:last] = own[np.argpartition(points[own, side], middle)]
            self.children[node] = (self._build(points, first, first + middle, leaf_rows), self._build(points, first + middle, last, leaf_rows))
        return node

    def best(self, query: np.ndarray, ids: np.ndarray, own_id: int, k: int, at_least: float) -> list[tuple[int, int]]:
        """The k best (score, id), ties to smaller ids, of those that score ``at_least``.

        ``ids`` are in the tree's order; points with ``own_id`` are left out.
        """

        def bound(node: int) -> float:
            return np.maximum(query * self.low[node], query * self.high[node]).sum()

        best_scores, best_ids = np.empty(0), np.empty(0, np.int64)
        queue = [(-bound(0), 0)] if self.spans else []
        while queue and -queue[0][0] >= at_least:
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    if (most := bound(child)) >= at_least:
                        heapq.heappush(queue, (-most, child))
                continue
            first, last = self.spans[node]
            scores = self.points[first:last] @ query
            fits = np.flatnonzero((scores >= at_least) & (ids[first:last] != own_id))
            scores, found = np.append(best_scores, scores[fits]), np.append(best_ids, ids[first:last][fits])
            top = np.lexsort((found, -scores))[:k]
            best_scores, best_ids = scores[top], found[top]
            if len(top) == k:
                at_least = max(at_least, best_scores[-1])
        return list(zip(best_scores.astype(np.int64).tolist(), best_ids.tolist(), strict=True))


def _search(candidates: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """(query_id, vec_id, score) of each query's best within its shard."""

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(points) and len(asked):
            tree = KdTree(matrix(points["vector"], width))
            ids = points["vec_id"].to_numpy()[tree.order]
            bounds = asked["at_least"].to_numpy(zero_copy_only=False)
            for own, query, bound in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"], width), bounds, strict=True):
                found += [(own, other, score) for score, other in tree.best(query, ids, own, k, bound)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns), strict=True)))

    key = ["shard", "query_block"]
    return candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products per query.

    Both inputs have vec_id and vector, an array of whole numbers whose
    products stay below 2^53.  A query is not compared with rows of its own
    id.  Ties go to the smaller vec_id.  Rows with a null id, a null vector or
    a component that is null or not finite take no part; of queries that
    repeat an id, the least vector asks.
    """
    vectors = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    queries = queries.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = stored(queries, "queries")
    width, shards = width_of(vectors, "vector"), max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    # A second hash, so that the rows of a shard do not all meet the same block of queries.
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    home = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards)).cast("int")
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    vectors = vectors.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumns({"query_block": block, "home": home})
    first = _search(vectors, queries.withColumn("shard", F.col("home")).withColumn("at_least", F.lit(float("-inf"))), width, k)
    first = stored(first, "home-matches")
    bounds = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    at_least = F.when(F.col("n") == k, F.col("least").cast("double")).otherwise(F.lit(float("-inf")))
    others = queries.join(bounds, queries.vec_id == bounds.query_id, "left").withColumn("at_least", F.coalesce(at_least, F.lit(float("-inf"))))
    others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    found = first.union(_search(vectors, others, width, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
