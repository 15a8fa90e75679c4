"""Hard negatives for contrastive training: the best-scoring rows of other labels that stay clearly below a positive.

Scores are exact integer inner products, looked up instead of multiplied. The components of a row are cut into bit planes,
and each plane into bytes of eight dimensions. For every eight dimensions an anchor has a table with the sum of its
components for each of the 256 subsets. So a byte of a plane is an index into a table, and the planes' sums, shifted and
added, are the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retention.llm.top_matches import best_rows, matrix, row_blocks, usable
from retention.session import durable

#: Anchors that are sent to the workers at once; more anchors take several rounds over the stored rows.
ANCHORS_AT_ONCE = 8192
#: Rows that a worker scores together, and anchors whose tables it holds meanwhile.
BLOCK_ROWS, TABLED_ANCHORS = 65_536, 16


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """Tables (groups x 256 x vectors): the sum of a vector's components in each subset of each eight dimensions. A subset
    without its highest member is a smaller one, so every sum takes one addition."""
    count, width = vectors.shape
    parts = np.zeros((-(-width // 8) * 8, count), np.int64)
    parts[:width] = vectors.T
    parts = parts.reshape(-1, 8, count)
    sums = np.zeros((len(parts), 256, count), np.int64)
    for place in range(8):
        sums[:, 1 << place : 2 << place] = sums[:, : 1 << place] + parts[:, place, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes (planes x groups x rows) of the components' two's complement, the sign plane first."""
    width = max(int(vectors.max(initial=0)).bit_length(), int(~vectors.min(initial=0)).bit_length()) + 1
    planes = [np.packbits(vectors >> bit & 1, axis=1, bitorder="little").T for bit in reversed(range(width))]
    return np.ascontiguousarray(planes)


def looked_up_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products (rows x anchors) of packed rows with the anchors that the tables belong to."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for place, plane in enumerate(planes):
        total <<= 1
        for codes, table in zip(plane, sums, strict=True):
            found = table[codes]
            total = total - found if place == 0 else np.add(total, found, out=total)
    return total


def _scored(rows: DataFrame, anchors: pa.Table, width: int, choose, schema: str) -> DataFrame:
    """Score all rows with all ``anchors``, a block at a time. ``choose(anchor, score, ids, labels)`` picks the result rows of an
    anchor from a block ordered by id."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors.drop(["vector"]).to_pylist(), matrix(anchors["vector"], width)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts, vectors = shared.value
        for block in row_blocks(batches, BLOCK_ROWS):
            block = block.sort_by("id")
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            planes = bit_planes(matrix(block["vector"], width))
            for start in range(0, len(facts), TABLED_ANCHORS):
                found = looked_up_scores(planes, subset_sums(vectors[start : start + TABLED_ANCHORS])).T
                for anchor, scores in zip(facts[start : start + TABLED_ANCHORS], np.ascontiguousarray(found), strict=True):
                    yield from choose(anchor, scores, ids, labels)

    return rows.mapInArrow(score, schema)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, id_column: str = "vec_id",
    label_column: str = "label", vector_column: str = "embedding", scale: float = 256,
) -> DataFrame:
    """Mine negatives for the rows where ``is_anchor`` holds: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    A row's score is its inner product with the anchor, components counting as ``floor(scale * x)``; ties go to the smaller id.
    An anchor's positives are its ``positives`` best other rows of the same label. For each positive come the ``negatives`` best
    rows of other labels that score between ``least`` and ``most`` percent of it; ``rank`` counts them from 1. Where fewer
    exist, all are returned.

    Rows with a null id, label or vector, an empty vector, or a component that is null or not finite take no part. Of rows
    with the same id the one with the smallest label, then vector, counts. Shorter vectors count as filled up with zeros.
    Other columns are ignored. Sums must stay within 64 bits.

    The rows are stored once and stay where they are; anchors come to them in rounds of about ``ANCHORS_AT_ONCE``, and only the
    best rows of each block are exchanged.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = rows.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    marked = valid.select(
        F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row")
    )
    stored = durable(marked.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    width, asked = stored.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    rounds = asked // ANCHORS_AT_ONCE + 1
    candidates = stored.select("id", "label", "vector")
    parts = []
    for number in range(rounds):
        anchors = candidates.where(stored["anchor"] & (F.pmod(F.xxhash64("id"), F.lit(rounds)) == number)).toArrow()
        if anchors.num_rows:
            parts.append(_mine(candidates, anchors, width, positives, negatives, least, most))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, parts) if parts else rows.sparkSession.createDataFrame([], schema)


def _mine(candidates: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    def of_same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        best = best_rows(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), positives)
        if len(best):
            yield pa.record_batch({"anchor_id": np.full(len(best), anchor["id"]), "positive_id": ids[best], "positive_score": scores[best]})

    def below_positives(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        other = np.flatnonzero(labels != anchor["label"])
        for positive, score in anchor["positives"] or []:
            hundredfold = 100 * scores[other]
            best = best_rows(scores, other[(least * score <= hundredfold) & (hundredfold <= most * score)], negatives)
            if len(best):
                same = {name: np.full(len(best), value) for name, value in (("anchor_id", anchor["id"]), ("positive_id", positive), ("positive_score", score))}
                yield pa.record_batch(same | {"negative_id": ids[best], "negative_score": scores[best]})

    def ranked(found: DataFrame, keys: list[str], by: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{by}_score").desc(), f"{by}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = _scored(candidates, anchors, width, of_same_label, "anchor_id long, positive_id long, positive_score long")
    best: dict[int, list[tuple[int, int]]] = {}
    for row in ranked(found, ["anchor_id"], "positive", positives).collect():
        best.setdefault(row.anchor_id, []).append((row.positive_id, row.positive_score))
    pairs = pa.array([best.get(anchor) for anchor in anchors["id"].to_pylist()], pa.list_(pa.list_(pa.int64())))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _scored(candidates, anchors.append_column("positives", pairs), width, below_positives, schema)
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
