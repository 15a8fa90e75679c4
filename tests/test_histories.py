"""Risk periods and result pages, against reference SQL and on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from retention.operators.histories import history_features, result_pages, risk_history
from retention.plans import service_reports as sr
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [(sr.risk_history, sr.RISK_HISTORY_SQL), (sr.batch_result_pages, sr.BATCH_RESULT_PAGES_SQL)])
def test_jobs_equal_reference_sql(spark, sf001, odd_root, job, sql):
    for root in (sf001, odd_root):
        assert_same(job(spark, root), duck(root), sql)


def test_a_period_goes_on_over_days_and_late_rows_count_at_their_time(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    rows = [(4, 1, at(3, 1), 0.9), (1, 1, at(1, 1), 0.8), (2, 1, at(2, 5), 0.7), (3, 1, at(2, 9), 0.1), (5, 1, at(2, 7), 0.75), (5, 1, at(2, 7), 0.75),
            (6, None, at(1, 1), 0.5), (7, 1, at(1, 2), None), (8, 2, at(1, 1), 0.3)]
    found = risk_history(spark.createDataFrame(rows, "id long, customer_id long, ts timestamp, churn_probability double"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "High", at(1, 1), at(2, 9), 3, 0.8), (1, 2, "Low", at(2, 9), at(3, 1), 1, 0.1), (1, 3, "High", at(3, 1), None, 1, 0.9),
        (2, 1, "Medium", at(1, 1), None, 1, 0.3)]


def test_pages_by_other_columns_and_filters(spark):
    rows = [(k, "b" if k % 5 else None, 100 - k % 7, None if k == 3 else k / 50, k % 2 == 0, "High" if k > 20 else "Low") for k in range(50)]
    log = spark.createDataFrame(rows, "id long, batch_id string, customer_id long, churn_probability double, churn_prediction boolean, risk_level string")
    for column, place, descending in (("customer_id", 2, False), ("churn_probability", 3, True)):
        found = result_pages(log, 4, column, descending, risk="Low", decision=False, pieces=3).orderBy("page", "position").collect()
        kept = [row for row in rows if row[1] and row[5] == "Low" and not row[4]]
        sign = -1 if descending else 1
        wanted = [row[0] for row in sorted(kept, key=lambda row: (row[place] is None, sign * (row[place] or 0), row[0]))]
        assert [row.id for row in found] == wanted
        assert [(row.page, row.position) for row in found] == [(k // 4 + 1, k % 4 + 1) for k in range(len(wanted))]
    assert result_pages(log.limit(0)).count() == 0


def test_history_features_equal_reference_sql(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        assert_same(sr.history_features(spark, root), duck(root), sr.HISTORY_FEATURES_SQL)


def test_history_features_with_early_insertions_and_ties(spark, tmp_path):
    # Made-up log: a clock that ran ahead (inserted before the prediction), equal times, equal scores, nulls and copies.
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(400):
        ts = start + dt.timedelta(hours=rng.randrange(120))
        rows.append((k, rng.choice([1, 1, 2, 3, None]), ts, rng.choice([None, 0.1, 0.25, 0.5, rng.random()]), ts + dt.timedelta(hours=rng.randrange(-30, 40))))
    frame = spark.createDataFrame(rows + rows[:50], "id long, customer_id long, ts timestamp, churn_probability double, created_at timestamp")
    frame.coalesce(1).write.parquet(str(tmp_path / "log"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW prediction_log AS SELECT * FROM read_parquet('{tmp_path}/log/*.parquet')")
    assert_same(history_features(frame), con, sr.HISTORY_FEATURES_SQL)
    assert history_features(frame.limit(0)).count() == 0
