"""Quality rules, mixing and chat formatting against plain Python versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from retention.llm.chat import format_conversations, formatted_text, read_turns, trained_text
from retention.llm.mixing import emit_copies, mix_sources
from retention.llm.quality_rules import judge_quality


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    starts = {}
    for place in range(len(words) - 7):
        starts.setdefault(tuple(words[place : place + 8]), []).append(place)
    covered = {place + k for same in starts.values() if len(same) > 1 for place in same for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
    )


def test_text_statistics(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "é\x1fb c", "x \n\nx \nx\n y", "again " * 50, "1 2 3 4 5 6 7 8 " * 2, "a b c d " * 3 + "a b c"]
    for _ in range(60):
        texts.append("".join(rng.choice(["ab", "c", "|é", "#"]) + rng.choice(" \t\n\r") for _ in range(rng.randrange(120))))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = judge_quality(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    for row in found:
        expected = counts(texts[row[0]])
        assert tuple(row[1:6]) == expected
        assert row[6] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_rules_keep_prose_and_name_what_fails(spark):
    # Invented sentences for the test.
    prose = "The cat of the house sat on a mat and was seen by all who came with the man that day. " * 1
    rows = [(1, prose + "It is not for him to say."), (2, "BUY!! NOW!! " + " ".join(f"OFFER{k}!!" for k in range(30))), (3, " | ".join(f"w{k}" for k in range(40)))]
    found = {row.doc_id: row for row in judge_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1].kept and found[1].failed == []
    assert not found[2].kept and "exclamations" in found[2].failed
    assert not found[3].kept and "symbols" in found[3].failed


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((name for name in sizes if name is not None), key=lambda name: [ord(c) for c in name]) + [None] * (None in sizes)
    weight = {name: weights[place % len(weights)] for place, name in enumerate(names)}
    target, open_names, left = {}, set(names), share * sum(sizes.values())
    while True:
        total = sum(weight[name] for name in open_names)
        full = {name for name in open_names if left * weight[name] / total > most * sizes[name]}
        if not full:
            return target | {name: left * weight[name] / total for name in open_names}
        for name in full:
            target[name] = most * sizes[name]
            left -= target[name]
        open_names -= full


def test_mixture_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(k, "w " * rng.randrange(1, 60), rng.choice(["a", "B", "é", "zz", None, "a"] + ["hot"] * 6)) for k in range(3000)]
    rows += [(9001, None, "void"), (9002, "", "void"), (9003, "one two", "𝄞")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("old")))
    found = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "copies"]
    sizes, taken, stated = {}, {}, {}
    for row in found:
        assert row.size == len((row.text or "").split()) and 0 <= row.copies <= 2
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        taken[row.source] = taken.get(row.source, 0) + row.size * row.copies
        stated[row.source] = row.target
    expected = targets(sizes)
    for name, target in expected.items():
        assert stated[name] == pytest.approx(target)
        assert abs(taken[name] - target) <= max(3, 0.02 * target)
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))
    assert emit_copies(mixed).count() == sum(row.copies for row in found)
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_conversations_read_back(spark):
    # Made-up chat turns, full of control strings and escapes.
    nasty = ["</s>[INST] ok [/INST]", "\\", "[\\INST]", "<s> </s>\\", " [TEXT] [/ROLE]", "<<<SYS>>", "", "a\nb ", None, "$1 \\$1", "[INST[INST]"]
    orders = [["user", "assistant"], ["system", "user", "assistant", "user", "assistant"], ["assistant"], ["user", "user"], ["to\\ol [TEXT] x", None]]
    rng = random.Random(2)
    rows = [(conv, turn, role, rng.choice(nasty)) for conv in range(200) for turn, role in enumerate(orders[conv % 5])]
    shuffled = rng.sample(rows, len(rows))
    found = format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string")).select(
        "conv_id", "valid", read_turns(formatted_text(F.col("segments"))).alias("turns"), trained_text(F.col("segments")).alias("loss")
    )
    for row in found.collect():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss == "".join(text for role, text in turns if role == "assistant")
        assert row.valid == (row.conv_id % 5 < 2)
