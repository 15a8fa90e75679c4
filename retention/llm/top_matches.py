"""Exact top-k inner-product search with the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retention.session import durable

FIRST_DEPTH = 32


def usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    filled = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        filled[row, : len(vector)] = vector.values.to_numpy()
    return filled


def row_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Tables of at least ``size`` rows (the last one: what is left)."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def best_rows(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores; of equal ones, the earlier rows."""
    if len(rows) > k:
        least = np.partition(scores[rows], -k)[-k]
        rows = rows[scores[rows] >= least]
    return rows[np.argsort(-scores[rows], kind="stable")][:k]


class SortedLists:
    """The vectors of a block with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best vectors, ties to the smaller id.

        All lists are read from the end that favours the query, four times as deep in every step. A row is scored when a list
        first shows it. What the next entries could reach together bounds every row not seen yet; when that is below the
        k-th best score, no other row can enter the result.
        """
        dims = np.flatnonzero(query)
        weights, rows = query[dims], len(self.ids)
        scores, seen = np.zeros(rows, np.int64), np.zeros(rows, bool)
        start, depth = 0, FIRST_DEPTH
        while True:
            steps = np.arange(start, min(depth, rows))[:, None]
            shown = np.full(rows, not len(dims))
            shown[self.lists[np.where(weights > 0, rows - 1 - steps, steps), dims]] = True
            new = np.flatnonzero(shown & ~seen)
            scores[new] = self.vectors[new] @ query
            seen[new] = True
            top = best_rows(scores, np.flatnonzero(seen & (self.ids != query_id)), k)
            if seen.all():
                return top, scores[top]
            edge = self.lists[np.where(weights > 0, rows - 1 - depth, depth), dims]
            if len(top) == k and self.vectors[edge, dims] @ weights < scores[top[-1]]:
                return top, scores[top]
            start, depth = depth, depth * 4


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
    scale: float = 256, block_rows: int = 16_384, block_queries: int = 8192,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``. Both tables have the id and vector columns; others are ignored.

    Components count as ``floor(scale * x)``. Rows with the query's own id are no candidates; ties go to the smaller id.
    Vectors that are null or empty, or hold a null or a number that isn't finite, and null ids take no part. Of rows with the
    same id the one with the smallest vector counts. Shorter vectors count as filled up with zeros. With fewer than ``k``
    candidates a query returns them all.

    The vectors are stored once and searched where they lie, ``block_rows`` at a time. Queries come to them in rounds of about
    ``block_queries``, and only the best rows of each block are exchanged. So what moves grows in step with the vectors.
    """

    def prepared(table: DataFrame) -> DataFrame:
        whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
        valid = table.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
        numbered = valid.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))
        return durable(numbered.groupBy("id").agg(F.min("vector").alias("vector")))

    rows, asked = prepared(vectors), prepared(queries)
    width = max(table.agg(F.max(F.size("vector"))).first()[0] or 0 for table in (rows, asked))
    rounds = asked.count() // block_queries + 1

    def search(part: pa.Table) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast((part["id"].to_pylist(), matrix(part["vector"], width)))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in row_blocks(batches, block_rows):
                lists = SortedLists(block["id"].to_numpy(), matrix(block["vector"], width))
                found = [(query_id, *lists.best(query_id, query, k)) for query_id, query in zip(*shared.value, strict=True)]
                places = np.concatenate([top for _, top, _ in found])
                yield pa.record_batch(
                    {
                        "query_id": np.repeat([query_id for query_id, _, _ in found], [len(top) for _, top, _ in found]),
                        "vec_id": lists.ids[places],
                        "score": np.concatenate([scores for _, _, scores in found]),
                    }
                )

        return rows.mapInArrow(best, "query_id long, vec_id long, score long")

    parts = (asked.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).toArrow() for number in range(rounds))
    found = [search(part) for part in parts if part.num_rows]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
