"""Removal of passages that stand word for word in an earlier document or earlier in the same one.

Fixed-block anchors find the repeats. A repeat of ``window`` words holds at least one whole reference block of half
that length, wherever the blocks' borders fall. So the non-overlapping blocks of every text are the index, every
rolling window of block length probes it, and only around hits are words compared over the full window length.
Neighbouring repeated windows join into the longest exact repeats, which are cut.

Documents travel in shards of neighbouring ids. The text is shuffled once, and the three passes read that exchange.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm.buckets import SCATTERED, bucket_count, meet, narrow, returned, scatter
from retention.llm.words import SPACE_PATTERN, WORD_PATTERN, WordHashes, grams, mix, text_bytes

_WORD = re.compile(WORD_PATTERN.encode())
_ONE, _TWO, _FOUR = np.uint64(1), np.uint64(2), np.uint64(4)
_PAIR_BASE = np.uint64(0xD6E8FEB86659FD93)


def _in_order(table: pa.Table) -> pa.Table:
    """Documents of a shard by id (null first), rows with equal ids by text."""
    return table.sort_by([("id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table


def _blocks(table: pa.Table, block: int, hashes: WordHashes) -> tuple[list[np.ndarray], np.ndarray]:
    """Per text the hashes of its rolling block-length windows, and the number of words."""
    rolled, sizes = [], []
    for text in text_bytes(table["text"]):
        words = text.split()
        rolled.append(grams(hashes.of(words), block))
        sizes.append(len(words))
    return rolled, np.array(sizes, np.int64)


def _windows(rolled: np.ndarray, block: int) -> np.ndarray:
    """Hashes of windows of two blocks, with the lowest bit cleared for a flag."""
    return mix(rolled[:-block] * _PAIR_BASE + rolled[block:]) & ~_ONE if len(rolled) > block else rolled[:0]


def _any_within(hit: np.ndarray, span: int) -> np.ndarray:
    """For every start, whether one of ``span + 1`` consecutive marks is set."""
    total = np.concatenate(([0], np.cumsum(hit)))
    return total[span + 1 :] > total[: -span - 1] if len(hit) > span else np.zeros(0, bool)


def _anchor_keys(rolled: np.ndarray, buckets: int) -> np.ndarray:
    """Exchange keys of block hashes; the two lowest bits are left for flags."""
    return narrow(rolled & ~np.uint64(3), buckets)


def _same(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the values, and the start of each run of equal ones in it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    return order, np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(values) else order


def _hit_anchors(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep block hashes that some text has as a reference block and that occur more than once."""
    order, starts = _same(keys >> _TWO)
    flags = keys[order] & np.uint64(3)
    runs = np.diff(np.append(starts, len(keys)))
    hit = (np.bitwise_or.reduceat(flags, starts) == 3) | (
        (np.bitwise_or.reduceat(flags & _ONE, starts) == 1) & (runs > 1)
    )
    chosen = np.zeros(len(keys), bool)
    chosen[order] = np.repeat(hit, runs)
    return chosen, keys & ~np.uint64(3)


def _repeats(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Send a window back to each shard after the first that has it, and to the first (flag 1) if it repeats there."""
    order, starts = _same(keys >> _ONE)
    runs = np.diff(np.append(starts, len(keys)))
    first = np.zeros(len(keys), bool)
    first[order] = np.repeat(np.minimum.reduceat(owners[order], starts), runs) == owners[order]
    return ~first | (keys & _ONE == 1), (keys & ~_ONE) | first.astype(np.uint64)


def _cut(text: bytes, gone: np.ndarray) -> str:
    """The text without the marked words; a kept word keeps the white space before it, but for the first."""
    kept, last = [], 0
    for word, drop in zip(_WORD.finditer(text), gone, strict=True):
        if not drop:
            kept.append(text[last : word.end()] if kept else word[0])
        last = word.end()
    return b"".join(kept).decode()


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, shard_documents: int = 512
) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words (an even number) whose words also start earlier: in a
    document with a smaller id, or earlier in the same one. Windows are judged on the texts as given.

    Returns the rows with their other columns, the text cut, and ``n_words`` and ``n_removed`` (long) of the text as
    given; columns of these names are replaced. A text that loses nothing stays as it is. A null text stays null and
    counts no words. A null id comes before all others, and rows with one id follow each other by text, so of two
    equal rows the second is cut. An empty table gives an empty result.
    """
    if window % 2 or window < 2:
        raise ValueError("window must be an even number of words")
    block = window // 2
    buckets = bucket_count(docs.count())
    names = [name for name in docs.columns if name not in (text_column, "n_words", "n_removed")]
    sharded = docs.select(
        F.coalesce(F.floor(F.col(id_column) / shard_documents).cast("long"), F.lit(-(2**62))).alias("owner"),
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.struct(*[F.col(name) for name in names]).alias("rest"),
    )
    hashes = WordHashes()

    def anchors(table: pa.Table) -> pa.Table:
        rolled, _ = _blocks(table, block, hashes)
        keys = _anchor_keys(np.concatenate(rolled), buckets)
        indexed = np.concatenate([np.arange(len(part)) % block == 0 for part in rolled])
        order, starts = _same(keys)
        if len(keys):
            flags = np.bitwise_or.reduceat(indexed[order].astype(np.uint64), starts)
            flags |= (np.diff(np.append(starts, len(keys))) > 1).astype(np.uint64) << _ONE
            keys = keys[order[starts]] | flags
        return scatter(table["owner"][0].as_py(), keys, buckets, 4)

    def windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return scatter(0, np.zeros(0, np.uint64), buckets, 8)
        hit, found = np.sort(returned(hits, 4)), []
        for rolled in _blocks(table, block, hashes)[0]:
            near = _any_within(_among(_anchor_keys(rolled, buckets), hit), block)
            found.append(_windows(rolled, block)[near])
        keys = np.concatenate(found)
        order, starts = _same(keys)
        keys = keys[order[starts]] | (np.diff(np.append(starts, len(keys))) > 1).astype(np.uint64)
        return scatter(table["owner"][0].as_py(), keys, buckets, 8)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = _in_order(table)
        rolled, sizes = _blocks(table, block, hashes)
        keys = returned(repeats, 8) if repeats.num_rows else np.zeros(0, np.uint64)
        earlier, here = np.sort(keys[keys & _ONE == 0]), np.sort(keys[keys & _ONE == 1] & ~_ONE)
        seen = np.zeros(len(here), bool)
        texts, removed = table["text"].to_pylist(), np.zeros(len(sizes), np.int64)
        for row, part in enumerate(rolled if len(keys) else []):
            found = _windows(part, block)
            again = _among(found, earlier)
            own = np.flatnonzero(_among(found, here))
            if len(own):
                place = np.searchsorted(here, found[own])
                first = np.zeros(len(own), bool)
                first[np.unique(place, return_index=True)[1]] = True
                again[own] = ~first | seen[place]
                seen[place] = True
            if again.any():
                starts = np.flatnonzero(again)
                edge = np.zeros(sizes[row] + 1, np.int64)
                edge[starts] += 1
                np.subtract.at(edge, starts + window, 1)
                gone = np.cumsum(edge[:-1]) > 0
                removed[row] = gone.sum()
                texts[row] = _cut(texts[row].encode(), gone)
        return pa.table(
            {"rest": table["rest"], "text": pa.array(texts, pa.string()), "n_words": sizes, "n_removed": removed}
        )

    result = T.StructType(
        [
            sharded.schema["rest"],
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    by_owner = sharded.groupBy("owner")
    hits = meet(by_owner.applyInArrow(anchors, SCATTERED), 4, _hit_anchors)
    repeats = meet(by_owner.cogroup(hits.groupBy("owner")).applyInArrow(windows, SCATTERED), 8, _repeats)
    clean = by_owner.cogroup(repeats.groupBy("owner")).applyInArrow(cut, result)
    order = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    return clean.select(
        *[F.col("text").alias(name) if name == text_column else F.col("rest").getField(name).alias(name) for name in order],
        "n_words",
        "n_removed",
    )


def _among(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    place = np.searchsorted(ranked, values)
    place[place == len(ranked)] = 0
    return ranked[place] == values


def words_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the words joined by one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " ")
    return F.sha2(F.trim(spaced), 256)
