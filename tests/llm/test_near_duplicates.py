"""Near-duplicate groups against all-pairs comparison, and signatures against exact similarities."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retention.llm.components import components
from retention.llm.near_duplicates import near_duplicates, super_minhash
from retention.llm.words import mix


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets[doc_id] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    root = {doc_id: doc_id for doc_id in sets}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {doc_id: (len(sets[doc_id]), find(doc_id), find(doc_id) == doc_id) for doc_id in sets}


def made_up_rows():
    """Random texts (made up for the test) in families of copies with more and more edited words."""
    rng = random.Random(11)
    word = lambda: f"W{rng.randrange(3000)}"
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "one two"), (7, "É è"), (8, "é è")]
    for family in range(12):
        base = [word() for _ in range(rng.randrange(3, 160))]
        for _ in range(rng.choice([1, 4, 30])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 100, " ".join(copy) if rng.random() < 0.8 else "\n".join(copy).upper()))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, id int")
    found = near_duplicates(docs, words=words, percent=percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == brute_force(rows, words, percent)


def test_null_ids_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "A B C")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(docs).select("doc_id", "component_id", "kept").collect()), key=str)
    assert found == [(4, 4, True), (4, 4, True), (9, 4, False), (None, None, True), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    universe = mix(np.arange(1, 1201, dtype=np.uint64))
    for common in (1000, 600, 5):
        a = universe[:1000]
        b = np.concatenate((universe[:common], mix(np.arange(9000, 10000 - common, dtype=np.uint64))))
        both = super_minhash(np.concatenate((a, b)), np.repeat([0, 1], [len(a), len(b)]), 2, 512)
        assert abs((both[0] == both[1]).mean() - common / (2000 - common)) < 0.08
    assert len(set(super_minhash(universe[:1], np.zeros(1, int), 1, 64)[0].tolist())) == 64


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 400).selectExpr("id * 7 % 400 as a", "(id * 7 + 7) % 400 as b").where("a != 0 and b != 0").repartition(8)
    assert {tuple(row) for row in components(edges).collect()} == {(node, 1) for node in range(2, 400)}
