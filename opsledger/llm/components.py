"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one task's links by links from each node to the lowest node it reaches there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(node, root(node)) for node in parent]
    pairs = [(node, top) for node, top in pairs if node != top]
    yield pa.RecordBatch.from_pydict(
        {"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())}
    )


def _settled(links: DataFrame) -> bool:
    """True if every node has one link, to a node without links of its own."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Map every linked node to the lowest node it reaches: ``a`` (node), ``b`` (lowest node).

    Links ``a, b`` are first contracted within tasks. Then every node's larger
    neighbours, and after that its smaller ones, are hung on its lowest neighbour,
    until each node hangs directly on its lowest one; that takes a number of steps
    that grows with the logarithm of the longest chain. The lowest node has no row.
    """
    links = stage(links.select("a", "b").distinct().mapInArrow(_contract, "a long, b long"), folder, "links-0")
    for step in count(1):
        if _settled(links):
            return links
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stage(larger.distinct(), folder, f"larger-{step}")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        links = stage(hung.mapInArrow(_contract, "a long, b long").distinct(), folder, f"links-{step}")
