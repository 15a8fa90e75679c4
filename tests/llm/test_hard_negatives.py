"""Hard negatives against plain inner products over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import hard_negatives as module
from retention.llm.hard_negatives import bit_planes, hard_negatives, looked_up_scores, subset_sums


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for width, largest in ((1, 1), (8, 300), (13, 5), (64, 2**20)):
        rows, anchors = (rng.integers(-largest, largest + 1, (size, width)) for size in (40, 6))
        assert (looked_up_scores(bit_planes(rows), subset_sums(anchors)) == rows @ anchors.T).all()
    assert (looked_up_scores(bit_planes(np.zeros((3, 4), np.int64)), subset_sums(np.ones((2, 4), np.int64))) == 0).all()


def plain(rows, positives=5, negatives=10):
    known = {}
    for key, label, vector in rows:
        if key is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            known.setdefault(key, []).append((label, [math.floor(256 * x) for x in vector]))
    known = {key: min(some) for key, some in known.items()}
    result = []
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), key) for key, (_, other) in known.items())
        for best, positive in [pair for pair in scored if known[pair[1]][0] == label and pair[1] != anchor][:positives]:
            fit = [pair for pair in scored if known[pair[1]][0] != label and 30 * -best <= 100 * -pair[0] <= 90 * -best]
            result += [(anchor, positive, rank, key, -best, -score) for rank, (score, key) in enumerate(fit[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_version(spark, monkeypatch, small):
    if small:
        for name, value in (("ANCHORS_AT_ONCE", 7), ("BLOCK_ROWS", 40), ("TABLED_ANCHORS", 3)):
            monkeypatch.setattr(module, name, value)
    rng = random.Random(4)
    # Coarse components, so that many scores tie.
    rows = [(key, rng.randrange(3), [rng.choice([0.5, 1.0, -0.25, 0.0]) + 0.5 for _ in range(rng.choice([9, 9, 5]))]) for key in range(400)]
    rows += [(None, 1, [1.0]), (1000, None, [1.0]), (1010, 1, None), (1020, 1, []), (1030, 1, [None, 1.0]), (1040, 2, [math.nan]), (1050, 2, [math.inf])]
    rows += [(20, 2, [0.5] * 9), (20, 2, [0.5] * 9), (31, 0, [1.0] * 9)] * 3 + [(2000, 77, [1.0] * 9)]
    table = spark.createDataFrame([(*row, "old") for row in rows], "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(True)).count() == 0
