"""Connected components of a distributed edge list, by local union-find and alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.session import durable


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of a partition; yields every node that isn't its set's smallest, with that."""
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[node] != root:
            parent[node], node = root, parent[node]
        return root

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(node, find(node)) for node in parent if find(node) != node]
    yield pa.record_batch({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _under_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.withColumnRenamed("least", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` for every node ``a`` of the edges ``(a, b)`` that has a smaller one in its component; ``b`` is the
    smallest. Each round ties nodes closer to it, so the rounds grow with the logarithm of the longest chain."""
    edges = durable(edges.mapInArrow(_contract, "a long, b long"))
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state or not seen[0]:
            return edges
        state = seen
        edges = durable(_under_smallest(_toward_smallest(edges)))
