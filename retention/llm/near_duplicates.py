"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find grouping.

Documents with equal shingle sets are one from the start. The rest meet in signature bands. Before any pair is
compared, a bound removes hopeless documents: a text whose shingles mostly occur nowhere else can't reach the
similarity with any other. In each band, members are compared with one centre. Only members that stay outside the band's
main component are then paired with the others, where what both share with the centre, and what else they share with
anyone, leaves the similarity possible; a pair that meets in several bands is made in the first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.buckets import SCATTERED, bucket_count, flat, narrow, scatter
from retention.llm.components import components
from retention.llm.words import WordHashes, bound_batches, grams, mix, text_bytes, text_slices
from retention.session import durable

BAND_ROWS = 4
#: Texts signed at once. Every shingle holds two bytes per signature slot meanwhile, so this bounds a worker's memory.
SKETCHED_BYTES = 1 << 19
_FULL = np.uint64(2**64 - 1)
_LEVEL = 0xA24BAED4963EE407


def super_minhash(elements: np.ndarray, owners: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signatures of several sets at once: ``elements`` are distinct hashes, ``owners`` the number of their set.

    Every element draws the slots in an order of its own, and its rank at step ``j`` lies between ``j`` and ``j + 1``.
    So a slot keeps the smallest rank of the first step that reaches it, and a set is finished, and its elements rest,
    after the step that fills its last slot.
    """
    signature = np.full((sets, slots), _FULL)
    order = None
    for step in range(slots):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((step + 1) * _LEVEL % 2**64))
        pick = step + (drawn >> np.uint64(32)).astype(np.int64) % (slots - step)
        if step == 0:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        rank = np.uint64(step) << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF)
        np.minimum.at(signature.reshape(-1), owners * slots + slot, rank)
        active = (signature == _FULL).any(axis=1)[owners]
        if step == 0:
            elements, owners, slot = elements[active], owners[active], slot[active]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), slot] = 0
        elif not active.all():
            elements, owners, order = elements[active], owners[active], order[active]
    return signature


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a lower-cased text; a text of fewer words is one shingle."""
    words = hashes.of(text.lower().split())
    return np.unique(grams(words, min(size, len(words)))) if len(words) else words


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Returns a row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id that is reachable over
    such links, the own one included) and ``kept`` (the two are equal). ASCII letters count as lower case. A text that
    is null or has no word has an empty set and no link. Rows with a null id are groups of their own, with a null
    ``component_id``, and kept. Of rows with the same id, all are kept or none. Extra columns are ignored.

    Bands are as many as leave a pair at the threshold unseen with a chance below one in a million.
    """
    bands = math.ceil(math.log(1e-6) / math.log(1 - (percent / 100) ** BAND_ROWS))
    hashes = WordHashes(250_000)
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(_LEVEL)
        for batch in batches:
            for part in text_slices(batch, "text", SKETCHED_BYTES):
                sets = [shingles(text, words, hashes) for text in text_bytes(part.column("text"))]
                sizes = np.array([len(one) for one in sets], np.int64)
                owners = np.repeat(np.arange(len(sets)), sizes)
                signature = super_minhash(np.concatenate(sets), owners, len(sets), bands * BAND_ROWS)
                keys = np.zeros((len(sets), bands), np.uint64) + salt
                for row in range(BAND_ROWS):
                    keys = mix(keys ^ signature[:, row::BAND_ROWS])
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "size": sizes,
                        "same": pa.array([hashlib.blake2b(one, digest_size=16).digest() if len(one) else None for one in sets], pa.binary()),
                        "bands": pa.ListArray.from_arrays(
                            np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.astype(np.int64).reshape(-1)
                        ),
                    }
                )

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SKETCHED_BYTES):
                sets = [shingles(text, words, hashes).tobytes() for text in text_bytes(part.column("text"))]
                yield pa.record_batch({"id": part.column("id"), "keys": pa.array(sets, pa.binary())})

    sketches = durable(texts.mapInArrow(sketch, "id long, size long, same binary, bands array<long>"))
    first = (
        sketches.where("size > 0 and id is not null")
        .groupBy("same")
        .agg(F.min(F.struct("id", "size", "bands")).alias("doc"))
        .select("same", "doc.*")
    )
    members = first.select("id", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").count().where("count > 1").select("band")
    members = durable(members.join(crowded, "band"))
    chosen = members.select("id").distinct()
    sets = durable(
        texts.join(chosen.hint("shuffle_hash"), "id", "left_semi")
        .mapInArrow(collect_sets, "id long, keys binary")
        .groupBy("id")
        .agg(F.min("keys").alias("keys"))
    )
    known = durable(_shared_counts(sets, bucket_count(docs.count())).where(f"100 * shared >= {percent} * size"))
    members = members.join(known, "id")
    centre = members.groupBy("band").agg(F.min(F.struct(F.expr("size - shared").alias("own"), "id")).alias("centre"))
    members = members.join(centre.select("band", F.col("centre.id").alias("centre")), "band")
    spokes = members.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    measured = durable(_compared(spokes, sets, percent))
    grouped = components(measured.where("alike").select("a", "b"))

    members = members.join(grouped.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    main = members.groupBy("band", "root").count().groupBy("band").agg(
        F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("roots")
    )
    split = (
        members.join(main.where("roots > 1"), "band")
        .join(measured.select(F.col("a").alias("id"), F.col("b").alias("centre"), "common"), ["id", "centre"], "left")
        .join(first.select("id", "bands"), "id")
        .select("band", "id", "root", "size", "bands", F.expr("root = main.root").alias("inside"), F.coalesce("common", "size").alias("central"), "shared")
        .withColumn("other", F.expr("greatest(shared - central, 0)"))
    )
    split = durable(split.drop("shared"))
    side = split.where("not inside").select("band", *[F.col(name).alias(f"a_{name}") for name in ("id", "root", "size", "bands", "central", "other")])
    most = "(least(central, a_central) + least(other, a_other))"
    rest = (
        side.join(split, "band")
        .where(f"root != a_root and 100 * {most} >= {percent} * (size + a_size - {most})")
        .where("(inside or id < a_id) and array_min(array_intersect(bands, a_bands)) = band")
        .select(F.col("a_id").alias("a"), F.col("id").alias("b"))
    )
    more = _compared(rest, sets, percent).where("alike").select("a", "b")
    grouped = components(grouped.union(more))

    roots = first.select("same", F.col("id").alias("first")).join(
        grouped.toDF("first", "root"), "first", "left"
    ).select("same", F.coalesce("root", "first").alias("root"))
    return (
        sketches.select("id", "size", "same")
        .join(roots, "same", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def _shared_counts(sets: DataFrame, buckets: int) -> DataFrame:
    """``(id, size, shared)``: how many shingles each set has, and how many of them another set has too."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, keys in zip(batch.column("id").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                sent = scatter(owner, narrow(np.frombuffer(keys, np.uint64), buckets), buckets, 4)
                yield from sent.to_batches()

    def count(table: pa.Table) -> pa.Table:
        keys, counts = flat(table["keys"], "<u4")
        _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        total = np.concatenate(([0], np.cumsum(times[place] > 1)))
        ends = np.cumsum(counts)
        return pa.table({"id": table["owner"], "size": counts, "shared": total[ends] - total[ends - counts]})

    met = sets.mapInArrow(send, SCATTERED).groupBy("bucket").applyInArrow(count, "id long, size long, shared long")
    return met.groupBy("id").agg(F.sum("size").alias("size"), F.sum("shared").alias("shared"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` with ``common``, the shingles that their full sets share, and whether they are ``alike``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, (a, b) in enumerate(zip(batch.column("a_keys"), batch.column("b_keys"), strict=True)):
                both = np.sort(np.concatenate((np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))), kind="stable")
                common[row], total[row] = (both[1:] == both[:-1]).sum(), len(both)
            alike = 100 * common >= percent * (total - common)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(common), pa.array(alike)], ["a", "b", "common", "alike"])

    with_sets = pairs.join(sets.toDF("a", "a_keys"), "a").join(sets.toDF("b", "b_keys"), "b")
    return with_sets.select("a", "b", "a_keys", "b_keys").mapInArrow(compare, "a long, b long, common long, alike boolean")
