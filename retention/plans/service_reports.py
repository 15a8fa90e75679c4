"""Jobs over the scoring service's own records: batches, audits, lists and log rollups."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import histories as hi
from retention.operators import log_analytics as la
from retention.operators import scoring_inputs as si
from retention.operators import scoring_reports as sr
from retention.operators.release import release_customers, release_log
from retention.plans.common import utc
from retention.session import state_path
from retention.sources import customers as cs
from retention.sources import logs


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return sr.batch_summary(logs.batches(spark, root), logs.predictions(spark, root))


def scores_by(spark: SparkSession, root: str, attribute: str = "Geography") -> DataFrame:
    utc(spark)
    return sr.scores_by(logs.predictions(spark, root), cs.customers(spark, root, columns=[attribute]), attribute)


def top_at_risk(spark: SparkSession, root: str, k: int = 100, risk: str | None = None,
                decision: str | None = None) -> DataFrame:
    utc(spark)
    return sr.top_at_risk(logs.predictions(spark, root, distinct=False), k, risk, decision)


def recent_predictions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    utc(spark)
    return sr.recent_predictions(logs.predictions(spark, root), n)


def attach_scores(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    people = cs.customers(spark, root, columns=["Surname", "Geography", "Gender", "Age", "Balance"])
    return sr.attach_scores(people, logs.predictions(spark, root, distinct=False))


def unify_prediction_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bring the log's old and new layouts into one, with the model inputs as typed columns. It is written in a folder per day
    (``log``), and predictions whose input record can't be read are listed beside it (``unreadable``)."""
    utc(spark)
    raw = logs.predictions(spark, root, distinct=False)
    target = out_root or state_path(spark, "unified_log", root=root)
    unified = si.unified_log(raw)
    by_day = unified.withColumn("day", F.to_date("ts")).hint("rebalance", "day")
    by_day.write.mode("overwrite").partitionBy("day").parquet(f"{target}/log")
    si.unreadable_inputs(raw).write.mode("overwrite").parquet(f"{target}/unreadable")
    return spark.read.schema(by_day.schema).parquet(f"{target}/log").select(*unified.columns)


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the inputs that customers are scored with have moved from the customer base, week by week."""
    utc(spark)
    return si.input_drift(cs.customers(spark, root, columns=si.INPUTS), logs.predictions(spark, root, distinct=False))


def risk_history(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return hi.risk_history(logs.predictions(spark, root, distinct=False))


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs from past behaviour, as the log showed it at each prediction."""
    utc(spark)
    return hi.history_features(logs.predictions(spark, root, distinct=False))


def batch_result_pages(spark: SparkSession, root: str, **choices) -> DataFrame:
    """Pages of every scored batch; ``choices`` are those of ``result_pages``."""
    utc(spark)
    return hi.result_pages(logs.predictions(spark, root, distinct=False), **choices)


def release_data(spark: SparkSession, root: str, secret: bytes | None = None, out_root: str | None = None) -> DataFrame:
    """Write customers (``customers``) and predictions (``log``) for analysts, joinable by ``customer_key`` but without personal
    identifiers, and return the predictions. Credit scores and salaries are readable only with the secret (``release.unseal``).

    The same ``secret`` gives the same keys in every release. Without one, a random secret serves this release alone and is
    forgotten: its keys match no other release, and nobody can open its sealed columns."""
    utc(spark)
    secret = secret or secrets.token_bytes(32)
    target = out_root or state_path(spark, "released", uuid.uuid4().hex, root=root)
    people = release_customers(cs.customers(spark, root), secret, ["RowNumber", "CustomerId", "Surname"], ["CreditScore", "EstimatedSalary"])
    people.write.parquet(f"{target}/customers")
    release_log(logs.predictions(spark, root, distinct=False), secret, ["customer_data"]).write.parquet(f"{target}/log")
    return spark.read.parquet(f"{target}/log")


def risk_audit(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return sr.risk_audit(logs.predictions(spark, root))


def log_metrics(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Metric rows per batch, appended once to the metrics log below the checkpoint folder."""
    utc(spark)
    rows = sr.batch_metric_rows(logs.batches(spark, root))
    sr.append_new_rows(rows, target or state_path(spark, "metrics_log", root=root), ["batch_id", "metric_name"])
    return rows


def daily_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Recompute the rollup from the log and upsert it; returns the recomputed dates."""
    utc(spark)
    rollup = la.daily_rollup(logs.predictions(spark, root))
    la.upsert_rollup(rollup, target or state_path(spark, "daily_rollup", root=root))
    return rollup


def day_metrics(spark: SparkSession, root: str, day: str = "2026-03-15") -> DataFrame:
    utc(spark)
    return la.day_metrics(logs.predictions(spark, root, distinct=False), day)


def prediction_trends(spark: SparkSession, root: str, as_of: str = "2026-03-31", days: int = 7) -> DataFrame:
    utc(spark)
    return la.prediction_trends(logs.predictions(spark, root, distinct=False), as_of, days)


def period_stats(spark: SparkSession, root: str, as_of: str = "2026-03-31", days: int = 30) -> DataFrame:
    utc(spark)
    return la.period_stats(logs.predictions(spark, root, distinct=False), as_of, days)


def risk_distribution(spark: SparkSession, root: str, as_of: str = "2026-03-31", days: int = 30) -> DataFrame:
    utc(spark)
    return la.risk_distribution(logs.predictions(spark, root, distinct=False), as_of, days)


def week_over_week(spark: SparkSession, root: str, as_of: str = "2026-03-31") -> DataFrame:
    utc(spark)
    return la.week_over_week(logs.predictions(spark, root, distinct=False), as_of)


# Reference SQL (DuckDB) used to test the jobs above.
DISTINCT_PREDICTIONS_SQL = "SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY id) = 1"

BATCH_SUMMARY_SQL = """
WITH p AS ({p}),
t AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE churn_prediction) AS ch,
        avg(churn_probability) AS ap,
        count(*) FILTER (WHERE lower(trim(risk_level)) = 'high') AS hi,
        count(*) FILTER (WHERE lower(trim(risk_level)) = 'medium') AS me,
        count(*) FILTER (WHERE lower(trim(risk_level)) = 'low') AS lo
      FROM p WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT b.batch_id, b.batch_size, b.processing_time_ms, coalesce(n, 0) AS scored,
  coalesce(ch, 0) AS predicted_churners, ch::DOUBLE / nullif(n, 0) AS churn_rate, ap AS avg_churn_probability,
  coalesce(hi, 0) AS high_risk, coalesce(me, 0) AS medium_risk, coalesce(lo, 0) AS low_risk
FROM batch_log b LEFT JOIN t USING (batch_id)
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

SCORES_BY_SQL = """
WITH p AS ({p}),
c AS (SELECT CustomerId, upper(substr(trim(Geography), 1, 1)) || lower(substr(trim(Geography), 2)) AS Geography
      FROM bank_customers WHERE CustomerId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1)
SELECT c.Geography, count(*) AS predictions, avg(churn_probability) AS mean_probability,
  count(*) FILTER (WHERE churn_prediction) AS predicted_churners,
  (count(*) FILTER (WHERE churn_prediction))::DOUBLE / nullif(count(churn_prediction), 0) AS predicted_rate
FROM p LEFT JOIN c ON p.customer_id = c.CustomerId GROUP BY c.Geography
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

TOP_AT_RISK_SQL = """
WITH l AS (SELECT * FROM prediction_log WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, id DESC) = 1)
SELECT row_number() OVER (ORDER BY churn_probability DESC, customer_id)::INT AS rank, customer_id,
  churn_probability, churn_prediction, risk_level, ts
FROM l ORDER BY churn_probability DESC, customer_id LIMIT 100
"""

RECENT_PREDICTIONS_SQL = """
WITH p AS ({p})
SELECT id, ts, customer_id, churn_probability, risk_level, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text,
  CASE WHEN churn_probability IS NULL THEN NULL ELSE printf('%.1f%%', churn_probability * 100) END AS probability_text
FROM p ORDER BY ts DESC, id DESC LIMIT 10
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

ATTACH_SCORES_SQL = """
WITH c AS (SELECT * FROM bank_customers WHERE CustomerId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1),
l AS (SELECT * FROM prediction_log WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, id DESC) = 1)
SELECT c.CustomerId, c.Surname, c.Geography, c.Gender, c.Age, c.Balance, l.churn_probability,
  l.churn_prediction, l.risk_level, l.model_version, l.ts AS scored_at
FROM c LEFT JOIN l ON c.CustomerId = l.customer_id
"""

RISK_AUDIT_SQL = """
WITH p AS ({p}), e AS (
  SELECT *, churn_probability >= coalesce(threshold_used, 0.5) AS ed,
    CASE WHEN churn_probability < 0.3 THEN 'low' WHEN churn_probability < 0.7 THEN 'medium' ELSE 'high' END AS er,
    2 * abs(churn_probability - 0.5) AS ec
  FROM p WHERE churn_probability IS NOT NULL)
SELECT model_version, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(churn_prediction <> ed, true)) AS decision_mismatch,
  count(*) FILTER (WHERE coalesce(lower(trim(risk_level)) <> er, true)) AS risk_mismatch,
  count(*) FILTER (WHERE coalesce(abs(confidence - ec) > 1e-9, true)) AS confidence_mismatch
FROM e GROUP BY model_version
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

DAILY_ROLLUP_SQL = """
WITH p AS ({p})
SELECT CAST(ts AS DATE) AS date, count(*) AS total_predictions,
  count(*) FILTER (WHERE churn_prediction) AS total_churners,
  avg(churn_probability) AS avg_churn_probability, avg(confidence) AS avg_confidence,
  count(*) FILTER (WHERE lower(trim(risk_level)) = 'high') AS high_risk_count,
  count(*) FILTER (WHERE lower(trim(risk_level)) = 'medium') AS medium_risk_count,
  count(*) FILTER (WHERE lower(trim(risk_level)) = 'low') AS low_risk_count
FROM p GROUP BY 1
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

DAY_METRICS_SQL = """
WITH p AS ({p}), d AS (SELECT * FROM p WHERE CAST(ts AS DATE) = DATE '2026-03-15')
SELECT DATE '2026-03-15' AS day, count(*) AS predictions, count(*) FILTER (WHERE churn_prediction) AS churners,
  coalesce(avg(churn_probability), 0) AS avg_probability, coalesce(avg(confidence), 0) AS avg_confidence,
  coalesce((count(*) FILTER (WHERE churn_prediction))::DOUBLE / nullif(count(*), 0), 0) AS churn_rate
FROM d
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

PREDICTION_TRENDS_SQL = """
WITH p AS ({p})
SELECT CAST(ts AS DATE) AS date, count(*) AS predictions, count(*) FILTER (WHERE churn_prediction) AS churners,
  avg(churn_probability) AS avg_probability,
  (count(*) FILTER (WHERE churn_prediction))::DOUBLE / count(*) AS churn_rate
FROM p WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-31' - INTERVAL 7 DAY AND DATE '2026-03-31' GROUP BY 1
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

PERIOD_STATS_SQL = """
WITH p AS ({p})
SELECT count(*) AS predictions, coalesce(avg(churn_probability), 0) AS avg_probability,
  count(*) FILTER (WHERE churn_prediction) AS churners, coalesce(avg(confidence), 0) AS avg_confidence
FROM p WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31'
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

RISK_DISTRIBUTION_SQL = """
WITH p AS ({p}), w AS (SELECT lower(trim(risk_level)) AS r FROM p
  WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31')
SELECT l.risk_level, (SELECT count(*) FROM w WHERE w.r = lower(l.risk_level)) AS predictions
FROM (VALUES ('High'), ('Medium'), ('Low')) l(risk_level)
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

WEEK_OVER_WEEK_SQL = """
WITH p AS ({p}),
d AS (SELECT CAST(ts AS DATE) AS date, count(*) AS n, count(*) FILTER (WHERE churn_prediction) AS ch,
        sum(confidence) AS cs, count(confidence) AS cn
      FROM p WHERE CAST(ts AS DATE) <= DATE '2026-03-31' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY date DESC) AS k, ch::DOUBLE / n AS rate FROM d),
s AS (SELECT avg(rate) FILTER (WHERE k <= 7) AS cur, avg(rate) FILTER (WHERE k > 7 AND k <= 14) AS prev,
        sum(n) FILTER (WHERE k <= 7) AS cn_, sum(ch) FILTER (WHERE k <= 7) AS cc,
        sum(cs) FILTER (WHERE k <= 7) / sum(cn) FILTER (WHERE k <= 7) AS conf FROM r)
SELECT cur AS current_rate, prev AS previous_rate,
  CASE WHEN prev IS NULL OR prev = 0 THEN 0 ELSE (cur - prev) / prev * 100 END AS pct_change,
  coalesce(cn_, 0)::BIGINT AS current_predictions, coalesce(cc, 0)::BIGINT AS current_churners,
  conf AS current_confidence FROM s
""".replace("{p}", DISTINCT_PREDICTIONS_SQL)

RISK_HISTORY_SQL = """
WITH l AS (
  SELECT customer_id, id, ts, churn_probability AS p,
    CASE WHEN churn_probability < 0.3 THEN 'Low' WHEN churn_probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
  FROM (SELECT DISTINCT ON (id) * FROM prediction_log)
  WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL),
c AS (SELECT *, risk_level IS DISTINCT FROM lag(risk_level) OVER (PARTITION BY customer_id ORDER BY ts, id) AS changed FROM l),
n AS (SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY customer_id ORDER BY ts, id) AS INT) AS period FROM c),
g AS (SELECT customer_id, period, risk_level, min(ts) AS valid_from, count(*) AS predictions, max(p) AS max_probability
  FROM n GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period) AS valid_to FROM g
"""

BATCH_RESULT_PAGES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY churn_probability DESC NULLS LAST, id) - 1 AS place
  FROM (SELECT DISTINCT ON (id) * FROM prediction_log) WHERE batch_id IS NOT NULL)
SELECT batch_id, place // 10 + 1 AS page, place % 10 + 1 AS position, id, customer_id, churn_probability, churn_prediction, risk_level
FROM r
"""

HISTORY_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM prediction_log WHERE customer_id IS NOT NULL)
SELECT r.id, r.customer_id, r.ts, count(h.id) AS earlier_scores, arg_max(h.churn_probability, (h.ts, h.id)) AS last_probability,
  avg(h.churn_probability) AS mean_probability, max(h.churn_probability) AS max_probability, max(h.ts) AS last_ts
FROM p r LEFT JOIN p h ON h.customer_id = r.customer_id AND h.id <> r.id AND h.churn_probability IS NOT NULL AND h.created_at < r.ts
GROUP BY ALL
"""
