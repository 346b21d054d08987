"""Connected components of a large graph, and links between bucketed items."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b: long); a component is its least node.

    Each turn links every node's larger neighbours, then its smaller ones, to
    its least neighbour, until all nodes hang on their least one.  The number
    of turns grows with the logarithm of the longest path.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x"))
        links = stored(smaller.select(F.col("x.b").alias("a"), F.col("x.least").alias("b")).where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def in_groups(batches: Iterable[pa.RecordBatch], key: list[str], rows: int, cut: bool = False) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``, each of whole groups.

    With ``cut``, a group of more rows is spread over several tables.
    """
    waiting: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            last = group_bounds(*(table[name].to_numpy() for name in key))[-2]
            if last or cut:
                yield table.slice(0, last or n)
                waiting = table.slice(last or n).to_batches()
                n = len(table) - (last or n)
    if n:
        yield pa.Table.from_batches(waiting).combine_chunks()


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where groups of equal neighbouring keys begin, and the end of the last."""
    n = len(keys[0])
    new = np.ones(n + 1, bool)
    if n:
        new[1:n] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect 0 .. n-1 as all pairs accepted by ``linked`` would.

    ``linked(i, others)`` says which others link with i.  Items are visited
    along the links, and each is compared only with items not reached yet, so
    a tight group costs little more than one comparison for each of its items,
    and no link that would join two groups is left out.
    """
    open_items = np.arange(n)
    queue: list[int] = []
    while len(open_items):
        if not queue:
            queue.append(int(open_items[0]))
            open_items = open_items[1:]
        item = queue.pop()
        if len(open_items):
            hits = linked(item, open_items)
            for other in open_items[hits].tolist():
                queue.append(other)
                yield item, other
            open_items = open_items[~hits]
