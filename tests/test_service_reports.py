import pytest
from pyspark.sql import functions as F

from retention.plans import service_reports as sr
from tests.oracle import assert_same, duck

CASES = [
    (sr.batch_summary, sr.BATCH_SUMMARY_SQL),
    (sr.scores_by, sr.SCORES_BY_SQL),
    (sr.top_at_risk, sr.TOP_AT_RISK_SQL),
    (sr.recent_predictions, sr.RECENT_PREDICTIONS_SQL),
    (sr.attach_scores, sr.ATTACH_SCORES_SQL),
    (sr.risk_audit, sr.RISK_AUDIT_SQL),
    (sr.day_metrics, sr.DAY_METRICS_SQL),
    (sr.prediction_trends, sr.PREDICTION_TRENDS_SQL),
    (sr.period_stats, sr.PERIOD_STATS_SQL),
    (sr.risk_distribution, sr.RISK_DISTRIBUTION_SQL),
    (sr.week_over_week, sr.WEEK_OVER_WEEK_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_daily_rollup_upserts(spark, sf01, tmp_path):
    target = str(tmp_path / "rollup")
    first = sr.daily_rollup(spark, sf01, target)
    assert_same(first, duck(sf01), sr.DAILY_ROLLUP_SQL)
    from retention.operators.log_analytics import read_rollup, upsert_rollup
    stored = read_rollup(spark, target)
    stored_dates = stored.count()
    # Rewriting one date keeps all the others.
    first_row = stored.orderBy("date").limit(1).collect()
    one = spark.createDataFrame(first_row, stored.schema).withColumn("total_predictions", F.lit(0).cast("bigint"))
    upsert_rollup(one, target)
    again = read_rollup(spark, target)
    assert again.count() == stored_dates
    assert again.where("total_predictions = 0").count() == 1


def test_log_metrics_append_once(spark, sf01, tmp_path):
    target = str(tmp_path / "metrics")
    rows = sr.log_metrics(spark, sf01, target)
    n = rows.count()
    sr.log_metrics(spark, sf01, target)
    assert spark.read.parquet(target).count() == n
    names = {r.metric_name for r in rows.select("metric_name").distinct().collect()}
    assert names == {"batch_size", "processing_time_ms", "ms_per_customer"}
