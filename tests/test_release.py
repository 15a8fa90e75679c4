"""Released tables: joinable by key, nothing personal left, sealed columns open only with the secret."""

import duckdb
import pytest

from retention.operators.release import pseudonym, unseal
from retention.plans import service_reports as sr
from retention.sources import customers as cs


def test_release_joins_by_key_and_seals_values(spark, odd_root, tmp_path):
    # A made-up secret.
    secret = b"a secret of the test"
    log = sr.release_data(spark, odd_root, secret, str(tmp_path / "a"))
    assert log.columns == ["id", "customer_key", "ts", "churn_probability", "churn_prediction", "risk_level", "confidence", "threshold_used",
                           "model_version", "prediction_type", "batch_id", "created_at"]
    keys = {row.id: row.customer_key for row in log.collect()}
    logged = dict(duckdb.sql(f"SELECT DISTINCT id, customer_id FROM read_parquet('{odd_root}/prediction_log.parquet')").fetchall())
    assert keys.keys() == logged.keys()
    pairs = {(logged[k], keys[k]) for k in keys}
    assert len(pairs) == len({number for number, _ in pairs}) == len({key for _, key in pairs})
    assert all((number is None) == (key is None) for number, key in pairs)

    people = spark.read.parquet(f"{tmp_path}/a/customers")
    assert people.columns == ["customer_key", "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard",
                              "IsActiveMember", "EstimatedSalary", "Exited"]
    opened = unseal(people, secret, {"CreditScore": "long", "EstimatedSalary": "double"})
    given = cs.customers(spark, odd_root)
    wanted = {(row.CreditScore, row.EstimatedSalary, row.Age) for row in given.collect()}
    assert {(row.CreditScore, row.EstimatedSalary, row.Age) for row in opened.collect()} == wanted
    assert people.count() == given.count() == people.select("customer_key").distinct().count()
    with pytest.raises(Exception, match="AES"):
        unseal(people, b"another", {"CreditScore": "long"}).collect()


def test_keys_repeat_under_one_secret_only_and_plans_do_not_show_it(spark):
    numbers = spark.createDataFrame([(2**60,), (2**60 + 1,), (None,)], "n long")
    keys = lambda secret: [row[0] for row in numbers.select(pseudonym(numbers.n, secret)).collect()]
    assert keys(b"one") == keys(b"one")
    assert len({*keys(b"one"), *keys(b"two")}) == 5
    assert "hushhush" not in numbers.select(pseudonym(numbers.n, b"hushhush"))._jdf.queryExecution().toString()
