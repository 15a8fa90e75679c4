"""Packed exchange of hash sets between groups of rows ("owners").

Every owner holds a set of 64-bit keys. To find keys that several owners share, each key goes to a bucket that
its value names, and the bucket's task sees all owners of the key. A row carries many keys as one binary value, so
a key costs 4 or 8 bytes in the shuffle. An owner sends a key once, however often it occurs there, so a key that
every document holds costs a bucket one entry per owner. Buckets grow in number with the data, not in size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retention.llm.words import release_memory

SCATTERED = "bucket long, owner long, keys binary"
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def narrow(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Keys of bucket number (high half) and 32 low hash bits, for exchanges that may confuse a few hashes."""
    return ((hashes >> _HALF) % np.uint64(buckets) << _HALF) | (hashes & _LOW)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per run of ``values``; ``ends`` holds the run borders, 0 first."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def flat(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All packed numbers of a binary column in one array, and how many each row holds."""
    release_memory()
    parts = column.to_pylist()
    values = np.frombuffer(b"".join(parts), dtype).astype(np.uint64)
    return values, np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(dtype).itemsize


def scatter(owner: int, keys: np.ndarray, buckets: int, width: int) -> pa.Table:
    """Rows that send an owner's distinct keys to their buckets. Width 4 expects keys made by ``narrow``."""
    target = keys >> _HALF if width == 4 else (keys >> _HALF) % np.uint64(buckets)
    order = np.argsort(target, kind="stable")
    target = target[order]
    starts = np.flatnonzero(np.diff(target, prepend=np.uint64(2**63)))
    payload = np.ascontiguousarray(keys[order].astype(f"<u{width}"))
    return pa.table(
        {
            "bucket": target[starts].astype(np.int64),
            "owner": np.full(len(starts), owner, np.int64),
            "keys": _binary(payload, np.append(starts, len(keys))),
        }
    )


def meet(
    scattered: DataFrame, width: int, choose: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Let the owners of each bucket meet: ``choose(owners, keys)`` returns which entries go back to their owner and
    the keys they go back with."""

    def bucket(table: pa.Table) -> pa.Table:
        keys, counts = flat(table["keys"], f"<u{width}")
        owners = np.repeat(table["owner"].to_numpy(), counts)
        chosen, keys = choose(owners, keys)
        owners, keys = owners[chosen], keys[chosen]
        order = np.argsort(owners, kind="stable")
        owners, keys = owners[order], np.ascontiguousarray(keys[order].astype(f"<u{width}"))
        starts = np.flatnonzero(np.diff(owners, prepend=owners[:1] - 1)) if len(owners) else np.zeros(0, np.int64)
        return pa.table(
            {
                "bucket": np.full(len(starts), table["bucket"][0].as_py(), np.int64),
                "owner": owners[starts],
                "keys": _binary(keys, np.append(starts, len(keys))),
            }
        )

    return scattered.groupBy("bucket").applyInArrow(bucket, SCATTERED)


def returned(table: pa.Table, width: int) -> np.ndarray:
    """The keys that came back to one owner, in the form that it sent them."""
    keys, counts = flat(table["keys"], f"<u{width}")
    if width == 4:
        keys |= np.repeat(table["bucket"].to_numpy().astype(np.uint64), counts) << _HALF
    return keys


def bucket_count(documents: int) -> int:
    """Buckets for so many documents: about a thousand documents' windows meet in each."""
    return 32 + documents // 1000
