"""Jump consistent hashing: balance, few moves, numbering without gaps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retention.llm.queries import document_shards
from retention.llm.shards import assign_shards, jump_hash, number_rows, write_shards


def test_appended_shards_take_only_their_part(spark):
    keys = spark.range(20_000).select("id", *[jump_hash(F.col("id"), n).alias(f"s{n}") for n in range(1, 12)]).toPandas()
    assert (keys.s1 == 0).all()
    for n in range(1, 11):
        moved = keys[keys[f"s{n}"] != keys[f"s{n + 1}"]]
        assert (moved[f"s{n + 1}"] == n).all()
        assert abs(len(moved) / len(keys) - 1 / (n + 1)) < 0.02
    assert keys.s8.value_counts().between(2300, 2700).all()


def test_many_shards(spark):
    shards = spark.range(3000).select(jump_hash(F.col("id"), 1_000_000).alias("shard")).toPandas().shard
    assert shards.between(0, 999_999).all() and shards.nunique() > 2900
    assert 450_000 < shards.mean() < 550_000


def test_slots_have_no_gaps_also_for_missing_and_repeated_ids(spark):
    rows = [(k % 700 if k % 3 else None, f"t{k % 50}") for k in range(2000)] + [(7, "same")] * 300
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"shard": F.lit("old"), "slot": F.lit("old"), "_rows": F.lit(1)})
    placed = number_rows(assign_shards(docs, 8), "shard", ["doc_id", "text"], chunk_rows=100)
    assert placed.columns == ["doc_id", "text", "shard", "_rows", "grown_shard", "slot"]
    found = placed.toPandas()
    assert len(found) == len(rows)
    assert found.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    empty = number_rows(assign_shards(docs.limit(0), 8), "shard", ["doc_id"])
    assert empty.count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('t', id) as text")
    write_shards(docs, str(tmp_path / "out"), 4, file_rows=50)
    assert sorted(os.listdir(tmp_path / "out"))[-4:] == [f"shard={k}" for k in range(4)]
    read = spark.read.parquet(str(tmp_path / "out"))
    assert read.where(F.col("shard") != jump_hash(F.col("doc_id"), 4)).count() == 0
    assert read.select("doc_id", "text").exceptAll(docs).count() == 0 and read.count() == 500


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    import zlib

    texts = [None, "", "é 𝄞", "x" * 300_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in document_shards(spark, str(tmp_path)).collect():
        content = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32, row.law) == (len(content) + 1, zlib.crc32(content), "key")
        assert row.grown_shard in (row.shard, 8)
