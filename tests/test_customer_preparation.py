"""CSV load, training matrix, bundles that replace each other, and names of feature families, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from retention.functions.ranks import quantile_columns
from retention.operators import training as tr
from retention.operators.evaluation import auc_by
from retention.plans import customer_reports as cr
from retention.plans import model_jobs as mj
from retention.sources.tables import CUSTOMER_SCHEMA

HEADER = ",".join(CUSTOMER_SCHEMA.names)


def test_csv_fields_come_back_unchanged(spark, tmp_path):
    names = ["Müller", ' O""Neil, Jr. ', "two\nlines", "NA", "#1", "back\\slash"]
    body = [f'{k},{k},"{name}",600,France,,41,3,0.1,1,1,0,1234567.89,0' for k, name in enumerate(names)]
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_bytes("\n".join([HEADER, *body[:3]]).encode("utf-8"))
    (folder / "b.csv").write_bytes("\n".join([HEADER, *body[3:], body[0].replace("0,0,", "9,9,", 1)]).encode("latin-1"))
    rows = {row.RowNumber: row for row in cr.load_customer_csv(spark, str(folder), str(tmp_path / "raw")).collect()}
    assert {k: row.Surname for k, row in rows.items()} == {k: name.replace('""', '"') for k, name in enumerate(names)} | {9: "Müller"}
    assert (rows[2].Gender, rows[2].Balance, rows[2].EstimatedSalary, rows[2].Age) == (None, 0.1, 1234567.89, 41)
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 7
    with pytest.raises(AnalysisException):
        cr.load_customer_csv(spark, str(tmp_path / "absent"))


def customer(number, key, score=600, country="France", gender="Male", age=40, balance=1.0, card=1, exited=0):
    return (number, key, "x", score, country, gender, age, 5, balance, 1, card, 1, 100.0, exited)


def test_training_matrix_fills_and_codes(spark, tmp_path):
    rows = [customer(1, 1, 500, " SPAIN"), customer(2, 2, 700, "spain "), customer(3, 3, None, "Spain"), customer(4, 4, 900, "Germany", None),
            customer(5, 5, 800, "Italy", "f", None, None, None), customer(6, 5, 800, "Italy", "female", None, None, None),
            customer(7, 6, exited=None), customer(8, None), customer(4, 4, 900, "Germany", None)]
    spark.createDataFrame(rows, CUSTOMER_SCHEMA).write.parquet(str(tmp_path / "bank_customers.parquet"))
    found = {row.CustomerId: tuple(row)[1:] for row in mj.training_matrix(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    # Spain is the most frequent country, 600 the median score of Spain.
    assert found == {
        1: (500.0, 1, 1, 40.0, 5.0, 1.0, 1.0, 1, 1, 100.0, 0), 2: (700.0, 1, 1, 40.0, 5.0, 1.0, 1.0, 1, 1, 100.0, 0),
        3: (600.0, 1, 1, 40.0, 5.0, 1.0, 1.0, 1, 1, 100.0, 0), 4: (900.0, 0, 1, 40.0, 5.0, 1.0, 1.0, 1, 1, 100.0, 0),
        5: (800.0, 1, 0, 40.0, 5.0, 0.0, 1.0, 1, 1, 100.0, 0)}
    new = spark.createDataFrame([customer(1, 50, 1, "germany"), customer(2, 51, None, None, "Female")], CUSTOMER_SCHEMA)
    coded = {row.CustomerId: (row.CreditScore, row.Geography, row.Gender) for row in mj.encode_for_scoring(new, str(tmp_path / "out")).collect()}
    assert coded == {50: (1.0, 0, 1), 51: (750.0, 1, 0)}


def test_null_counts_are_written_though_checks_fail(spark, tmp_path):
    rows = [customer(1, 1, 5000), customer(2, 2, None)]
    spark.createDataFrame(rows, CUSTOMER_SCHEMA).write.parquet(str(tmp_path / "bank_customers.parquet"))
    checks = cr.ingest_customers(spark, str(tmp_path), str(tmp_path / "stage"))
    assert checks.where("severity = 'error' and not passed").count() == 1 and not (tmp_path / "stage").exists()
    counts = {row["column"]: row.null_count for row in spark.read.parquet(str(tmp_path / "stage_null_counts")).collect()}
    assert counts["CreditScore"] == 1 and counts["Age"] == 0


def test_bundles_replace_each_other_and_come_back(spark, tmp_path):
    root = str(tmp_path)
    assert mj.current_bundle(spark, root) is None
    for path in ("first", "second"):
        mj.use_bundle(spark, root, path)
        assert mj.current_bundle(spark, root) == path
    assert mj.restore_bundle(spark, root) == "first" == mj.current_bundle(spark, root)


def test_a_quantile_between_equal_values_is_that_value(spark):
    values = spark.createDataFrame([(49999.37,)] * 8, "v double")
    assert quantile_columns(values, [], "v", {"low": 0.1}).first().low == 49999.37


def test_forests_keep_node_ids_between_passes(spark):
    rows = [(float(k % 7), float(k % 5), k % 2) for k in range(40)]
    prepared = tr.assemble(spark.createDataFrame(rows, "a double, b double, Exited long"), ["a", "b"])
    assert tr.fit_model("forest", prepared, num_trees=2, max_depth=2).getCacheNodeIds()


def test_fitted_medians_and_modes(spark):
    """Medians by country ignore unknown countries; of equally frequent values the smallest is the mode."""
    rows = [customer(1, 1, 500, "Spain", "Male", 20, card=1), customer(2, 2, 700, " spain", "Female", 30, card=0),
            customer(3, 3, 900, "Atlantis", None, 70, card=None), customer(4, 4, None, "France", None, None, card=None)]
    prep = tr.fit_cleaning(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    assert prep.geo_medians == {"CreditScore": {"Spain": 600.0}, "EstimatedSalary": {"Spain": 100.0, "France": 100.0}}
    assert (prep.medians["CreditScore"], prep.medians["Age"]) == (700.0, 30.0)
    assert prep.modes == {"Geography": "Spain", "Gender": "Female", "HasCrCard": 0}
    none = tr.fit_cleaning(spark.createDataFrame([], CUSTOMER_SCHEMA))
    assert none.modes == {"Geography": "Unknown", "Gender": "Unknown", "HasCrCard": 0} and none.medians["Age"] is None


def test_folds_share_the_passes_of_their_preparations(spark):
    """Each fold's preparation equals one fitted on the other folds alone."""
    rows = [customer(k, k, 400 + 7 * k if k % 4 else None, ["Spain", "France", "Atlantis"][k % 3], ["Male", "Female"][k % 2], 20 + k, card=k % 2)
            for k in range(1, 13)]
    people = spark.createDataFrame(rows, CUSTOMER_SCHEMA).withColumn("fold", F.pmod("CustomerId", F.lit(3)).cast("int")).cache()
    alone = [tr.fit_cleaning(people.where(F.col("fold") != k)) for k in range(3)]
    assert tr.fit_fold_cleanings(people, 3) == alone and alone[0] != alone[1]


def test_tree_fits_of_small_tables_run_few_tasks(spark, monkeypatch):
    people = spark.range(40).repartition(8)
    assert tr.in_few_tasks(people).rdd.getNumPartitions() == 1
    monkeypatch.setattr(tr, "ROWS_PER_TASK", 15)
    fewer = tr.in_few_tasks(people)
    assert fewer.rdd.getNumPartitions() == 3 and fewer.count() == 40


def test_held_out_scores_no_longer_hold_the_models(spark):
    """Each customer has one score, by the model of its own fold, and reading the scores runs no model."""
    rows = [(float(k % 7), k % 2, k % 3) for k in range(42)]
    data = tr.assemble(spark.createDataFrame(rows, "a double, Exited long, fold int"), ["a"])
    folds = [tr.Fold(k, 14, data.where(F.col("fold") != k), data.where(F.col("fold") == k), tr.CleaningModel()) for k in range(3)]
    models = tr.fold_models(folds, "logistic")
    scores = tr.held_out_scores(folds, models)
    assert {row["fold"]: row["count"] for row in scores.groupBy("fold").count().collect()} == {0: 14, 1: 14, 2: 14}
    assert "UDF" not in scores._jdf.queryExecution().toString()
    for fold, customers, auc in tr.held_out_aucs(folds, models):
        alone = tr.probability(models[fold], folds[fold].test).withColumnRenamed("probability", "churn_probability")
        assert customers == 14 and auc == auc_by(alone).first()["auc"]
