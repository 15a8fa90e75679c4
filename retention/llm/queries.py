"""Corpus jobs over the text tables below a root folder, each as ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.chat import format_conversations, formatted_text, read_turns, trained_text
from retention.llm.divergence import source_divergence
from retention.llm.language import identify_languages, train_language_model
from retention.llm.mixing import mix_sources
from retention.llm.near_duplicates import near_duplicates
from retention.llm.page_text import extract_main_text
from retention.llm.quality_model import score_quality, train_quality_model
from retention.llm.quality_rules import judge_quality
from retention.llm.repeated_passages import remove_repeated_passages, words_digest
from retention.llm.sampling import id_remainder
from retention.llm.sentence_pieces import decode_tokens, encode_texts
from retention.llm.shards import assign_shards, number_rows
from retention.llm.top_matches import top_matches
from retention.session import durable
from retention.sources.tables import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document loses because a passage of 20 or more of them stands earlier, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", words_digest(F.col("text")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles; the smallest id of a group stays."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), words=3, percent=85)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, read them back from the formatted text, and digest what was read."""
    formatted = format_conversations(turns).withColumn("formatted", formatted_text(F.col("segments")))
    read = formatted.withColumns({"turns": read_turns(F.col("formatted")), "loss": trained_text(F.col("segments"))})
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def default_model_path() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to the very same text."""
    with open(model_path or default_model_path(), "rb") as file:
        model = file.read()
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), model)
    return decode_tokens(encoded, model).select(
        "doc_id",
        F.coalesce(F.size("tokens"), F.lit(0)).cast("long").alias("n_tokens"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"),
        "tokens",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is held out."""
    docs = read_table(spark, root, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = train_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three quarters of the ids; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 4) == 2
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "quality")
    model = train_quality_model(docs.join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among eight, its place there, and where it goes if a ninth shard is added. Texts are read
    once: their sizes and checksums are stored, and the rest works on these."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    placed = number_rows(assign_shards(durable(docs), 8), "shard", ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How unlike the sources of each language are, and the terms that each source overuses."""
    return source_divergence(read_table(spark, root, "documents"))
