"""Corpus preparation in five stages: from raw documents to the token ids of a de-duplicated, weighted mix.

Every stage takes ``(spark, docs, root)`` and works on all rows that the stage before it left. All but the last return
the columns of ``docs``. Null and empty texts leave in the first stage, as they have no language.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm.language import UNDETERMINED, identify_languages, train_language_model
from retention.llm.mixing import emit_copies, mix_sources
from retention.llm.near_duplicates import near_duplicates
from retention.llm.queries import default_model_path
from retention.llm.repeated_passages import remove_repeated_passages
from retention.llm.sentence_pieces import encode_texts
from retention.session import checkpoint_root
from retention.sources.tables import read_table

#: Below this score no language fits better than a guess.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; store the recognised one where ``lang`` is null. If no document has a
    label, there is nothing to recognise languages by, and all texts with a letter stay."""
    model = train_language_model(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs, model)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return labelled.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id. Ids may be missing or repeated, so
    rows are told apart by a number of their own, which is written with them to a folder of this run."""
    path = os.path.join(checkpoint_root(spark), f"numbered-{uuid.uuid4().hex}")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates(numbered, id_column="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    first = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return numbered.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds too, and drop documents of which nothing is left."""
    clean = remove_repeated_passages(docs).where("n_removed < n_words")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    return emit_copies(mix_sources(docs)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    with open(default_model_path(), "rb") as file:
        return encode_texts(docs, file.read())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_by_weight),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents below ``root``. Each stage's result is written to a folder of this run below the
    shared checkpoint folder and read from there by the next."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
