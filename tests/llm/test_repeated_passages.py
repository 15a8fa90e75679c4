"""Passage removal against a brute-force search over every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from retention.llm.repeated_passages import remove_repeated_passages, words_digest


def brute_force(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            if key in seen:
                gone.update(range(start, start + window))
            seen.add(key)
        kept = " ".join(word for place, word in enumerate(words) if place not in gone)
        result[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def made_up_rows() -> list[tuple[int, str | None]]:
    """Random texts (made up for the test) that share passages of many lengths at many offsets."""
    rng = random.Random(5)
    word = lambda: rng.choice("é ab ba cab\x1fx x y  zig zag".split(" ")) + str(rng.randrange(400))
    pool = [[word() for _ in range(rng.randrange(4, 70))] for _ in range(12)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "one")]
    for doc_id in range(4, 160):
        words: list[str] = []
        for _ in range(rng.randrange(1, 5)):
            words += [word() for _ in range(rng.randrange(30))]
            passage = rng.choice(pool)
            start = rng.randrange(len(passage))
            words += passage[start:] if rng.random() < 0.5 else passage
        rows.append((doc_id * 7, "".join(w + rng.choice([" ", "\n", " \t"]) for w in words)))
    rows.append((5000, "again " * 100))
    rows.append((5001, rows[20][1]))
    return rows


@pytest.mark.parametrize("window,shard", [(20, 512), (6, 16)])
def test_equals_brute_force(spark, window, shard):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_passages(docs, window=window, shard_documents=shard).select(
        "doc_id", "n_words", "n_removed", words_digest(F.col("text")).alias("digest")
    )
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == brute_force(rows, window)


def test_other_columns_white_space_and_odd_rows(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [
        (1, f"a\n{passage}\nb", "x", 9),
        (2, f"c \n d {passage}\te\nf", None, None),
        (None, "  spaces  stay ", "y", 1),
        (3, f"a\n{passage}\nb", "z", 2),
        (3, f"a\n{passage}\nb", "z", 2),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, n_words int")
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "owner", "n_words", "n_removed"]
    texts = sorted(found.select("doc_id", "text", "owner").collect(), key=str)
    assert [row.text for row in texts] == [f"a\n{passage}\nb", "c \n d\te\nf", "", "", "  spaces  stay "]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
