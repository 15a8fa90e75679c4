"""Bounded, repeatable samples of labelled rows for model fitting, and the split by id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_column: str, parts: int) -> Column:
    """``crc32`` of the id's decimal text modulo ``parts``: a split that doesn't depend on other rows."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, id_column: str, bound: int) -> DataFrame:
    """The ``bound`` rows whose ids have the smallest hashes (all, if fewer). Only hashes are sorted, never whole rows."""
    rank = F.xxhash64(F.col(id_column).cast("long"))
    smallest = rows.select(rank.alias("rank")).orderBy("rank").limit(bound).agg(F.max("rank")).first()[0]
    return rows.where(rank <= F.lit(smallest).cast("long"))


def sample_per_label(rows: DataFrame, bound: int) -> DataFrame:
    """For every ``label``, the rows with the smallest ``rank`` (a hash): an equal part of ``bound`` each, at least one, or
    all, if fewer. Of rows with the same label and rank, one stays."""
    each = max(1, bound // max(1, rows.select("label").distinct().count()))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, np.ndarray] = {}
        for batch in batches:
            ranks = batch.column("rank").to_numpy()
            for label in pc.unique(batch.column("label")).to_pylist():
                own = ranks[pc.equal(batch.column("label"), label).to_numpy(zero_copy_only=False)]
                best[label] = np.unique(np.concatenate((best.get(label, own[:0]), own)))[:each]
        for label, ranks in best.items():
            yield pa.record_batch({"label": pa.array([label] * len(ranks), pa.string()), "rank": ranks})

    found = rows.select("label", "rank").mapInArrow(smallest, "label string, rank long")
    last = found.groupBy("label").agg(F.array_max(F.slice(F.array_sort(F.collect_set("rank")), 1, each)).alias("last"))
    return rows.join(F.broadcast(last), "label").where("rank <= last").drop("last").dropDuplicates(["label", "rank"])
