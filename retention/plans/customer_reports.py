"""Jobs that profile, validate and explore the customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import explore as ex
from retention.operators import quality as qa
from retention.plans.common import utc
from retention.session import state_path
from retention.sources import customers as cs
from retention.sources.files import read_csv
from retention.sources.tables import CUSTOMER_SCHEMA


def _customers(spark, root, tidy=True, labelled=False):
    utc(spark)
    return cs.customers(spark, root, tidy=tidy, labelled=labelled)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return ex.value_counts(_customers(spark, root))


def churn_by(spark: SparkSession, root: str) -> DataFrame:
    return ex.churn_by(_customers(spark, root, labelled=True))


def crosstab(spark: SparkSession, root: str) -> DataFrame:
    return ex.crosstab(_customers(spark, root, labelled=True))


def churn_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return ex.churn_by_age_band(_customers(spark, root, labelled=True))


def rate_pivot(spark: SparkSession, root: str) -> DataFrame:
    return ex.rate_pivot(_customers(spark, root, labelled=True))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return ex.histogram(_customers(spark, root))


def density(spark: SparkSession, root: str) -> DataFrame:
    return ex.density(_customers(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return ex.box_stats(_customers(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ex.correlation_matrix(_customers(spark, root))


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    return ex.label_correlations(_customers(spark, root))


def group_profile(spark: SparkSession, root: str) -> DataFrame:
    return ex.group_profile(_customers(spark, root))


def rule_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ex.rule_cohorts(_customers(spark, root))


def key_insights(spark: SparkSession, root: str) -> DataFrame:
    return ex.key_insights(_customers(spark, root, labelled=True))


def sample_customers(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return ex.sample_n(_customers(spark, root, tidy=False), n, seed)


def outlier_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return ex.outlier_report(cs.raw_customers(spark, root))


def outliers_iqr(spark: SparkSession, root: str, k: float = 0.5) -> DataFrame:
    utc(spark)
    return ex.outliers_iqr(cs.raw_customers(spark, root), k=k)


def outliers_mad(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    utc(spark)
    return ex.outliers_mad(cs.raw_customers(spark, root), threshold=threshold)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.quality_report(cs.raw_customers(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.numeric_summary(cs.raw_customers(spark, root))


def approx_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.numeric_summary(cs.raw_customers(spark, root), approximate=True)


def categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.categorical_summary(cs.raw_customers(spark, root))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.column_info(cs.raw_customers(spark, root))


def approx_column_info(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.column_info(cs.raw_customers(spark, root), approximate=True)


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.missing_report(cs.raw_customers(spark, root))


def check_processed(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return qa.check_processed(cs.raw_customers(spark, root))


def ingest_customers(spark: SparkSession, root: str, stage: str | None = None) -> DataFrame:
    """Run the load checks; write the null counts, and the interim stage only when no error check fails."""
    utc(spark)
    raw = cs.raw_customers(spark, root)
    if not qa.schema_issues(raw):
        # Every declared column is present with a compatible type: hold it to the declared type; extra
        # columns follow unchanged.
        declared = {f.name: f.dataType for f in CUSTOMER_SCHEMA.fields}
        raw = raw.select(*[F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in raw.columns])
    checks = qa.ingest_checks(raw).cache()
    failed = checks.where("severity = 'error' AND NOT passed").count()
    target = stage or state_path(spark, "stages", "interim_customers", root=root)
    qa.null_counts(raw).write.mode("overwrite").parquet(target + "_null_counts")
    if failed == 0:
        raw.write.mode("overwrite").parquet(target)
    return checks


def load_customer_csv(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    """Load the customer CSV files of a folder, each in its own encoding, with the declared types, and store them as the raw
    stage. A missing folder raises."""
    target = stage or state_path(spark, "stages", "raw_customers", root=folder)
    read_csv(spark, folder, CUSTOMER_SCHEMA).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB) used to test the jobs above.
CUSTOMERS_SQL = """
SELECT * REPLACE (
  upper(substr(trim(Geography), 1, 1)) || lower(substr(trim(Geography), 2)) AS Geography,
  upper(substr(trim(Gender), 1, 1)) || lower(substr(trim(Gender), 2)) AS Gender)
FROM bank_customers WHERE CustomerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1
"""

CHURN_BY_SQL = """
WITH c AS ({c}), l AS (
  SELECT 'Geography' AS attribute, Geography AS value, Exited FROM c UNION ALL
  SELECT 'Gender', Gender, Exited FROM c UNION ALL
  SELECT 'NumOfProducts', CAST(NumOfProducts AS VARCHAR), Exited FROM c UNION ALL
  SELECT 'HasCrCard', CAST(HasCrCard AS VARCHAR), Exited FROM c UNION ALL
  SELECT 'IsActiveMember', CAST(IsActiveMember AS VARCHAR), Exited FROM c)
SELECT attribute, value, count(*) AS customers, count(*) FILTER (WHERE Exited = 1) AS churners,
  100.0 * count(*) FILTER (WHERE Exited = 1) / count(*) AS churn_rate
FROM l WHERE Exited IS NOT NULL GROUP BY attribute, value
""".replace("{c}", CUSTOMERS_SQL)

VALUE_COUNTS_SQL = """
WITH c AS ({c}), l AS (
  SELECT 'Geography' AS col, Geography AS value FROM c UNION ALL
  SELECT 'Gender', Gender FROM c UNION ALL
  SELECT 'NumOfProducts', CAST(NumOfProducts AS VARCHAR) FROM c UNION ALL
  SELECT 'HasCrCard', CAST(HasCrCard AS VARCHAR) FROM c UNION ALL
  SELECT 'IsActiveMember', CAST(IsActiveMember AS VARCHAR) FROM c UNION ALL
  SELECT 'Exited', CAST(Exited AS VARCHAR) FROM c)
SELECT col AS "column", value, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM c) AS pct
FROM l GROUP BY col, value
""".replace("{c}", CUSTOMERS_SQL)

CHURN_BY_AGE_BAND_SQL = """
WITH c AS ({c}), b AS (SELECT * FROM (VALUES (0, 30, '18-30'), (30, 40, '31-40'), (40, 50, '41-50'),
  (50, 60, '51-60'), (60, 100, '60+')) v(lo, hi, band))
SELECT b.band, count(c.Age) AS customers, count(c.Age) FILTER (WHERE c.Exited = 1) AS churners,
  100.0 * count(c.Age) FILTER (WHERE c.Exited = 1) / nullif(count(c.Age), 0) AS churn_rate
FROM b LEFT JOIN c ON c.Age > b.lo AND c.Age <= b.hi AND c.Exited IS NOT NULL GROUP BY b.band
""".replace("{c}", CUSTOMERS_SQL)

GROUP_PROFILE_SQL = """
WITH c AS ({c}), g AS (
  SELECT Geography, count(*) AS customers, count(*) FILTER (WHERE Exited = 1) AS churners,
    100.0 * count(*) FILTER (WHERE Exited = 1) / nullif(count(Exited), 0) AS churn_rate,
    avg(Age) AS mean_age, avg(CreditScore) AS mean_credit_score, avg(Balance) AS mean_balance,
    avg(EstimatedSalary) AS mean_salary
  FROM c WHERE Geography IS NOT NULL GROUP BY Geography)
SELECT *, mean_age / nullif(max(mean_age) OVER (), 0) AS rel_age,
  mean_credit_score / nullif(max(mean_credit_score) OVER (), 0) AS rel_credit_score,
  mean_balance / nullif(max(mean_balance) OVER (), 0) AS rel_balance,
  mean_salary / nullif(max(mean_salary) OVER (), 0) AS rel_salary
FROM g
""".replace("{c}", CUSTOMERS_SQL)

RULE_COHORTS_SQL = """
WITH c AS ({c}),
q AS (SELECT quantile_cont(Balance, 0.75) AS pb, quantile_cont(EstimatedSalary, 0.75) AS ps FROM c),
f AS (SELECT c.*, coalesce(Balance > pb, false) OR coalesce(EstimatedSalary > ps, false) AS HighValue,
        coalesce(IsActiveMember = 1 AND NumOfProducts >= 2 AND HasCrCard = 1, false) AS HighlyActive,
        coalesce(Age <= 35, false) AS YoungCustomer, coalesce(Age >= 55, false) AS SeniorCustomer FROM c, q),
l AS (SELECT 'HighValue' AS cohort, * FROM f WHERE HighValue UNION ALL
      SELECT 'HighlyActive', * FROM f WHERE HighlyActive UNION ALL
      SELECT 'YoungCustomer', * FROM f WHERE YoungCustomer UNION ALL
      SELECT 'SeniorCustomer', * FROM f WHERE SeniorCustomer),
n AS (SELECT * FROM (VALUES ('HighValue'), ('HighlyActive'), ('YoungCustomer'), ('SeniorCustomer')) v(cohort))
SELECT n.cohort, count(l.cohort) AS customers, 100.0 * count(l.cohort) / (SELECT count(*) FROM c) AS pct,
  100 * avg(l.Exited) AS churn_rate, avg(l.Age) AS avg_age, avg(l.Balance) AS avg_balance, avg(l.Tenure) AS avg_tenure
FROM n LEFT JOIN l USING (cohort) GROUP BY n.cohort
""".replace("{c}", CUSTOMERS_SQL)

NUMERIC_SUMMARY_SQL = """
WITH l AS (UNPIVOT (SELECT RowNumber::DOUBLE AS RowNumber, CustomerId::DOUBLE AS CustomerId,
    CreditScore::DOUBLE AS CreditScore, Age::DOUBLE AS Age, Tenure::DOUBLE AS Tenure, Balance::DOUBLE AS Balance,
    NumOfProducts::DOUBLE AS NumOfProducts, HasCrCard::DOUBLE AS HasCrCard, IsActiveMember::DOUBLE AS IsActiveMember,
    EstimatedSalary::DOUBLE AS EstimatedSalary, Exited::DOUBLE AS Exited FROM bank_customers)
  ON COLUMNS(*) INTO NAME col VALUE v)
SELECT col AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY col
"""

MISSING_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM bank_customers),
l AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE RowNumber IS NULL) AS RowNumber, count(*) FILTER (WHERE CustomerId IS NULL) AS CustomerId,
    count(*) FILTER (WHERE Surname IS NULL) AS Surname, count(*) FILTER (WHERE CreditScore IS NULL) AS CreditScore,
    count(*) FILTER (WHERE Geography IS NULL) AS Geography, count(*) FILTER (WHERE Gender IS NULL) AS Gender,
    count(*) FILTER (WHERE Age IS NULL) AS Age, count(*) FILTER (WHERE Tenure IS NULL) AS Tenure,
    count(*) FILTER (WHERE Balance IS NULL) AS Balance, count(*) FILTER (WHERE NumOfProducts IS NULL) AS NumOfProducts,
    count(*) FILTER (WHERE HasCrCard IS NULL) AS HasCrCard,
    count(*) FILTER (WHERE IsActiveMember IS NULL) AS IsActiveMember,
    count(*) FILTER (WHERE EstimatedSalary IS NULL) AS EstimatedSalary, count(*) FILTER (WHERE Exited IS NULL) AS Exited
  FROM bank_customers) ON COLUMNS(*) INTO NAME col VALUE missing_count),
a AS (SELECT count(*) AS k FROM bank_customers b WHERE NOT (b IS NOT NULL) OR
  RowNumber IS NULL OR CustomerId IS NULL OR Surname IS NULL OR CreditScore IS NULL OR Geography IS NULL OR
  Gender IS NULL OR Age IS NULL OR Tenure IS NULL OR Balance IS NULL OR NumOfProducts IS NULL OR HasCrCard IS NULL OR
  IsActiveMember IS NULL OR EstimatedSalary IS NULL OR Exited IS NULL)
SELECT col AS "column", missing_count, 100.0 * missing_count / n AS missing_pct,
  CASE WHEN 100.0 * missing_count / n > 50 THEN 'drop' WHEN 100.0 * missing_count / n > 20 THEN 'investigate'
       ELSE 'impute' END AS action, k AS rows_with_any_null
FROM l, t, a WHERE missing_count > 0
"""
