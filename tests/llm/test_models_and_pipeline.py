"""Learned operators by held-out accuracy, and the whole corpus preparation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.llm import queries
from retention.llm.language import ByteLabeller, identify_languages, pack, train_language_model
from retention.llm.quality_model import WORD_SLOTS, FactorisationMachine, score_quality, train_quality_model
from retention.sources.tables import read_table


def test_gradients_of_the_recurrent_network():
    model = ByteLabeller(["a", "b"], hidden=3)
    for reader in model.readers:
        reader.table, reader.inner = reader.table.astype(float), reader.inner.astype(float)
    codes, _ = pack([b"abca", b"cab\x01"])
    reader = model.readers[0]
    wanted = np.random.default_rng(0).normal(size=(4, 2, 3))
    loss = lambda: (reader.read(codes[:, :4])[0] * wanted).sum()
    _, steps = reader.read(codes[:, :4], keep=True)
    table, inner = reader.learn(codes[:, :4], steps, wanted)
    for weights, gradient, places in ((reader.table, table, [(97, 0), (98, 4), (99, 8)]), (reader.inner, inner, [(0, 0), (1, 5), (2, 7)])):
        for place in places:
            before = weights[place]
            weights[place] = before + 1e-2
            above = loss()
            weights[place] = before - 1e-2
            below = loss()
            weights[place] = before
            assert gradient[place] == pytest.approx((above - below) / 2e-2, rel=0.05, abs=1e-3)


def test_languages_of_held_out_documents(spark, sf01):
    found = queries.document_languages(spark, sf01).join(read_table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    right, rows = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_odd_texts_have_no_language(spark):
    # Invented words for the test.
    labelled = spark.createDataFrame([(k, "lorem ipsum dolor" if k % 2 else "zyx wvu tsr", "la" if k % 2 else "xx") for k in range(40)], "doc_id long, text string, lang string")
    model = train_language_model(labelled, most_words=4000)
    texts = [None, "", "12 !!", "dolor " * 3000, "z" * 100, "ipsum"]
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found][:4] == ["und", "und", "und", "la"] and found[0].score == 0
    assert all(0 <= row.score <= 1 for row in found)


def test_rare_languages_are_learned(spark):
    # Invented words for the test: one document in a rare language among 3,000 others, and no label at all.
    rows = [(k, "lorem ipsum dolor", "la") for k in range(3000)] + [(None, " ", "xx")] * 50 + [(None, "zyx wvu tsr", "xx")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert train_language_model(labelled, most_documents=20, most_words=4000).labels == ["la", "xx"]
    model = train_language_model(labelled.withColumn("lang", F.lit(None).cast("string")))
    assert [tuple(row) for row in identify_languages(labelled.limit(1), model).select("lang_pred", "score").collect()] == [("und", 0.0)]


def test_a_long_text_is_learned_from_a_draw_of_all_its_words(spark):
    # Invented words for the test; the second half of the long text has words of its own.
    rows = [(1, "lorem ipsum " * 100_000 + "dolor amet " * 100_000, "la"), (2, "zyx wvu", "xx")]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), words_each=50)
    texts = spark.createDataFrame([(1, "dolor amet"), (2, "lorem"), (3, "wvu")], "doc_id int, text string")
    assert [row.lang_pred for row in identify_languages(texts, model).orderBy("doc_id").collect()] == ["la", "la", "xx"]


def test_quality_without_labels_is_undecided(spark):
    labelled = spark.createDataFrame([(1, "some text", None), (2, None, 5)], "doc_id long, text string, quality int")
    for rows in (labelled, labelled.limit(0)):
        model = train_quality_model(rows)
        assert [tuple(row) for row in score_quality(labelled.select("text"), model).select("score", "predicted").distinct().collect()] == [(0.5, 0)]


def test_quality_of_held_out_documents(spark, sf01):
    found = queries.document_quality(spark, sf01).join(read_table(spark, sf01, "labels"), "doc_id")
    right, rows = found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert rows > 50 and right > 0.95


def test_factor_sums_equal_all_pairs(spark):
    model = FactorisationMachine(factors=3)
    numbers, values = np.array([1, 5, WORD_SLOTS]), np.array([0.5, -1.0, 2.0])
    pairs = sum(model.factors[numbers[a]] @ model.factors[numbers[b]] * values[a] * values[b] for a in range(3) for b in range(a))
    assert model.score(numbers, values)[0] == pytest.approx(1 / (1 + np.exp(-pairs)))
    found = score_quality(spark.createDataFrame([(1, None), (2, "")], "score int, text string"), model).collect()
    assert found[0].score == found[1].score
