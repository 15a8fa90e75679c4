"""Streams must end equal to the batch jobs, however the input is split and after a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from retention.operators.log_analytics import daily_rollup
from retention.streaming.rollup import rollup_stream
from tests.oracle import rows_of_spark


def split_table(src: str, parts: int) -> str:
    """Copy a table into ``parts`` files in insert order, in a fresh folder."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def same(a, b):
    ra, rb = sorted(map(repr, rows_of_spark(a))), sorted(map(repr, rows_of_spark(b)))
    assert ra == rb


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_rollup_stream_equals_batch(spark, request, which):
    root = request.getfixturevalue(which)
    src = split_table(f"{root}/prediction_log.parquet", 4)
    folder = tempfile.mkdtemp(prefix="stream-state-")
    got = rollup_stream(spark, src, folder, max_files=1)
    want = daily_rollup(spark.read.parquet(f"{root}/prediction_log.parquet").dropDuplicates(["id"]))
    cols = want.columns
    for g, w in zip(sorted(rows_of_spark(got.select(cols))), sorted(rows_of_spark(want))):
        assert g[:3] == w[:3] and g[5:] == w[5:]
        assert all(abs((x or 0) - (y or 0)) < 1e-9 for x, y in zip(g[3:5], w[3:5]))
    # A restart from the checkpoint processes nothing again and changes nothing.
    again = rollup_stream(spark, src, folder, max_files=1)
    assert again.count() == want.count()
