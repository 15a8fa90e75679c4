"""What a campaign is worth, whom it contacts, and what a new model would change."""

import math

import pytest
from pyspark.sql import functions as F

from retention.functions.ranks import places
from retention.operators import training as tr
from retention.operators.evaluation import campaign_value
from retention.plans import model_jobs as mj
from retention.sources import customers as cs
from tests.oracle import duck


def test_campaign_value_of_few_customers(spark):
    scored = spark.createDataFrame([(k, int(k == 1), 0.5) for k in range(1, 4)], "CustomerId long, Exited long, churn_probability double")
    rows = [tuple(row) for row in campaign_value(scored).orderBy("tenth").collect()]
    assert [row[:3] for row in rows] == [(4, 1, 1), (7, 1, 0), (10, 1, 0)]
    assert [row[6:] for row in rows] == [(50.0, 250.0, True), (100.0, 200.0, False), (150.0, 150.0, False)]
    assert rows[0][4:6] == (1.0, 3.0) and rows[2][4:6] == (1.0, 1.0)
    stay = campaign_value(scored.withColumn("Exited", F.lit(0))).collect()
    assert all(row.reached is None and row.lift is None and not row.best for row in stay)
    assert campaign_value(scored.limit(0)).count() == 0


def test_places_count_up_over_partitions(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("k")).repartition(7)
    placed = places(rows, [F.col("k").desc(), F.col("id").asc()]).collect()
    assert [row.id for row in sorted(placed, key=lambda row: row.place)] == sorted(range(1000), key=lambda k: (-(k % 3), k))
    assert {row.place for row in placed} == set(range(1, 1001))


@pytest.fixture(scope="module")
def bundle(spark, sf001, tmp_path_factory):
    people = tr.compact(tr.labelled_customers(cs.customers(spark, sf001)))
    prep = tr.fit_cleaning(people)
    model = tr.fit_model("boosted", tr.assemble(prep.transform(people)), num_trees=5, max_depth=3)
    path = str(tmp_path_factory.mktemp("bundle") / "model")
    tr.save_bundle(spark, path, "boosted", model, prep, "test", {})
    return path


def test_worklist_explains_every_customer_at_risk(spark, sf001, bundle, tmp_path):
    threshold = 0.6
    found = mj.retention_worklist(spark, sf001, bundle, threshold, background=20).collect()
    scores = {row.CustomerId: row.churn_probability for row in mj.score_customers(spark, sf001, bundle, log_root=str(tmp_path)).collect()}
    left = {row.CustomerId for row in cs.customers(spark, sf001).where("Exited = 1").collect()}
    assert found and {row.CustomerId for row in found} == {k for k, p in scores.items() if p >= threshold} - left
    assert len({row.base_value for row in found}) == 1
    for row in found:
        assert set(row.attributions) == set(tr.MATRIX_FEATURES)
        assert row.churn_probability == scores[row.CustomerId]
        assert math.isclose(row.base_value + sum(row.attributions.values()), row.churn_probability, abs_tol=1e-9)
        assert row.driver == min(row.attributions, key=lambda name: (-row.attributions[name], name))
        assert row.action == mj.DRIVER_OFFERS.get(row.driver, mj.OTHER_OFFER)


def test_shadow_test_replays_readable_inputs(spark, odd_root, bundle):
    found = mj.shadow_test(spark, odd_root, bundle).collect()
    replayed = duck(odd_root).execute("""
        SELECT model_version, count(*), count(*) FILTER (WHERE churn_probability >= 0.7), avg(churn_probability)
        FROM (SELECT DISTINCT ON (id) * FROM prediction_log)
        WHERE churn_probability IS NOT NULL AND json_valid(customer_data) AND json_type(CASE WHEN json_valid(customer_data) THEN customer_data END) = 'OBJECT'
        GROUP BY 1""").fetchall()
    assert sorted((row.model_version, row.replayed, row.logged_churners) for row in found) == sorted(row[:3] for row in replayed)
    means = {row[0]: row[3] for row in replayed}
    for row in found:
        assert math.isclose(row.logged_mean, means[row.model_version], abs_tol=1e-9)
        assert row.new_churners == row.logged_churners + row.to_churn - row.to_stay
        assert row.mean_change >= abs(row.new_mean - row.logged_mean) - 1e-9
