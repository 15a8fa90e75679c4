"""Typed model inputs from the prediction log and their drift, on small made-up records."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from retention.plans import service_reports as sr

LOG = ("id long, ts timestamp, customer_id long, churn_probability double, churn_prediction boolean, risk_level string, confidence double, "
       "threshold_used double, model_version string, prediction_type string, batch_id string, customer_data string")


def logged(number, data, day=1, level=" hIGH ", threshold=None):
    return (number, dt.datetime(2026, 1, day, 12), 7, 0.8, True, level, 0.6, threshold, "1", "single", None, data)


@pytest.fixture
def log(spark):
    # Invented input records, some of them broken on purpose.
    texts = ['{"Age": 41.0, "Geography": " france ", "Balance": 10, "Tenure": 2.5, "notes": {"Gender": "x"}}',
             '{"Age": "41", "Geography": 3, "age": 5, "HasCrCard": true, "CreditScore": 1e3, "Gender": null}',
             '{"Age": 41', "[41]", '"text"', "", None, "{}", '{"Age": 99999999999999999999999, "EstimatedSalary": 0.1}']
    rows = [logged(k, text, day=1 + k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3] + [logged(90, None, level="other", threshold=0.7)], LOG)


def test_unreadable_records_are_set_aside(spark, log, tmp_path):
    log.write.parquet(str(tmp_path / "prediction_log.parquet"))
    whole = sr.unify_prediction_log(spark, str(tmp_path), str(tmp_path / "out"))
    assert whole.count() == 10
    assert spark.read.parquet(str(tmp_path / "out/log/day=2026-01-03")).select("id").collect() == [(2,)]
    assert {tuple(row) for row in spark.read.parquet(str(tmp_path / "out/unreadable")).select("id", "customer_data").collect()} == {
        (2, '{"Age": 41'), (3, "[41]"), (4, '"text"'), (5, "")}
