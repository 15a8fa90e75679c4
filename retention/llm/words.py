"""Word and n-gram hashing of Arrow text columns, shared by the de-duplication and scoring operators.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return), which is what ``bytes.split()`` yields. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_GRAM_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """Memo of word -> 64-bit hash. It starts over when full, so a worker's memory stays bounded."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words; empty if there are fewer words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _GRAM_BASE + hashes[k : k + count]
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``most_bytes`` (a longer text is a run of its own)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def bound_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> None:
    """Let this session hand rows to Python in batches of about ``most_bytes``. Spark's own bound, 64 MB, is held several times
    over by an executor's JVM and its Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most_bytes)


def release_memory() -> None:
    """Give memory that Arrow has freed but holds back to the system. A worker waiting for its next task keeps it otherwise, and
    an executor has several such workers."""
    pa.default_memory_pool().release_unused()


def with_texts(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    """A batch of packed rows (``row``) with their texts as ``text`` beside them. So a text comes to Python only once."""
    rows = batch.column("row")
    return pa.record_batch({"row": rows, "text": rows.field(column)})


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
