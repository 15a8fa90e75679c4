"""Vocabulary differences between sources, against a plain version with whole numbers of any size."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from retention.llm import divergence, perfect_hash
from retention.llm.divergence import source_divergence
from retention.llm.perfect_hash import PerfectHash, ShardedHash, shard_numbers


def plain(rows, least, most=50):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        found = [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found]
        documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    result = []
    for lang, seen in documents.items():
        kept = [term for term, times in seen.items() if times >= least]
        own = {source: count for (name, source), count in counts.items() if name == lang}

        def shares(count):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        usual = shares(sum(own.values(), Counter()))
        share = {source: shares(count) for source, count in own.items()}
        for source in own:
            pairs = [(-sum(abs(share[source][t] - share[other][t]) for t in kept), other.encode()) for other in own if other != source]
            terms = [(usual[t] - share[source][t], t.encode()) for t in kept if own[source][t] and share[source][t] > usual[t]]
            for part, some in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(some, 1)]
    return sorted(result)


def random_rows():
    rng = random.Random(5)
    words = ["The", "the", "naïve", "ÉCOLE", "x1y", "don't", "日本", "a", "b", "𝄞", "tail-end", "Z"]
    rows = []
    for _ in range(400):
        source = rng.choice(["web", "web", "web", "books", "é", None, ""])
        some = words[: 6 if source == "web" else 12]
        text = rng.choice([" ", "\n", "7", "_"]).join(rng.choice(some) for _ in range(rng.randrange(30)))
        rows.append((rng.choice([text, text, text, text, None]), rng.choice(["en", "en", "de", None]), source))
    return rows + [("rare words only", "xx", "one"), ("", "xx", "two"), ("long " * 100_000, "en", "web"), ("y" * 200_000, "en", "web")]


def compared(spark, rows, least):
    docs = spark.createDataFrame([(*row, 1, "old") for row in rows], "text string, lang string, source string, count int, value string")
    return sorted(map(tuple, source_divergence(docs, least_documents=least).collect()))


def test_equals_plain_version(spark):
    rows = random_rows()
    assert compared(spark, rows, 8) == plain(rows, 8)


def test_small_shards_blocks_and_counters_give_the_same(spark, monkeypatch):
    for name, value in (("SHARD_TERMS", 3), ("TERMS_AT_ONCE", 5), ("HELD_COUNTERS", 10), ("TABLE_CELLS", 8)):
        monkeypatch.setattr(divergence, name, value)
    rows = random_rows()
    assert compared(spark, rows, 3) == plain(rows, 3)


def test_no_kept_terms_and_no_rows(spark):
    rows = [("few words", "en", "a"), ("here", "en", "b")]
    assert compared(spark, rows, 30) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert compared(spark, [], 30) == []


def test_perfect_hash_is_minimal_and_knows_its_keys(monkeypatch):
    keys = pa.array([f"key {k}".encode() for k in range(5000)], pa.binary())
    made = PerfectHash.build(keys)
    assert sorted(made.find(keys)) == list(range(5000))
    assert (made.find(pa.array([f"other {k}".encode() for k in range(5000)], pa.binary())) == -1).all()

    plain_hashes = perfect_hash.key_hashes
    # Seed 0 gives two keys the same hash, so they can't part there.
    monkeypatch.setattr(perfect_hash, "key_hashes", lambda keys, seed: plain_hashes(keys, seed) // np.uint64(1 if seed else 2**62))
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(5000))


def test_sharded_hash_finds_only_held_shards():
    keys = pa.array([f"{k}".encode() for k in range(2000)], pa.binary())
    own = shard_numbers(keys, 5)
    held = {shard: PerfectHash.build(keys.take(pa.array(np.flatnonzero(own == shard)))) for shard in (1, 3)}
    index = ShardedHash(5, held)
    slots = index.find(keys)
    assert ((slots >= 0) == np.isin(own, (1, 3))).all()
    assert sorted(slots[slots >= 0]) == list(range(len(index.numbers)))
    assert (index.numbers[slots[slots >= 0]] >> 32 == own[slots >= 0]).all()
