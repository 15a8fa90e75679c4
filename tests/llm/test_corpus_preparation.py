"""The corpus preparation over whole tables and over odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from retention.sources.tables import read_table


def test_stages_keep_columns_and_repeat_words_as_asked(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == [*docs.columns, "tokens"]
    assert found.where("text is null or lang is null or size(tokens) = 0").count() == 0
    assert found.join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0
    assert found.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_one_document_of_a_group_stays_without_unique_ids(spark):
    # Made-up texts: one loaded twice under its id, one without ids, one under two ids, and one that stands alone.
    texts = {name: " ".join(f"{name}{k}" for k in range(12)) for name in "abcd"}
    rows = [(1, texts["a"]), (1, texts["a"]), (None, texts["b"]), (None, texts["b"]), (7, texts["c"]), (5, texts["c"]), (None, texts["c"]), (5, texts["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, texts["a"]), (None, texts["b"]), (5, texts["c"]), (5, texts["d"])], key=str)


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0
