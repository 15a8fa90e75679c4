"""Jobs that derive and rank features, explain churn scores and profile segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.exprs import tidy_category
from retention.operators import explain as xp
from retention.operators import features as fe
from retention.operators import segments as sg
from retention.operators import selection as se
from retention.plans.common import utc
from retention.session import durable, state_path
from retention.sources import customers as cs

FEATURES = cs.FEATURE_COLUMNS


def _customers(spark, root, tidy=False, labelled=False):
    utc(spark)
    return cs.customers(spark, root, tidy=tidy, labelled=labelled)


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.ratio_features(_customers(spark, root))


def behaviour_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.behaviour_features(_customers(spark, root))


def fixed_bins(spark: SparkSession, root: str) -> DataFrame:
    return fe.fixed_bins(_customers(spark, root))


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    return fe.quantile_bins(_customers(spark, root))


def balance_categories(spark: SparkSession, root: str) -> DataFrame:
    return fe.balance_categories(_customers(spark, root))


def polynomial_interactions(spark: SparkSession, root: str) -> DataFrame:
    return fe.polynomial_interactions(_customers(spark, root))


def zscore_log_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.zscore_log_features(_customers(spark, root))


def _complete(spark, root):
    return se.complete_cases(_customers(spark, root), FEATURES)


def anova_scores(spark: SparkSession, root: str) -> DataFrame:
    return se.anova_scores(_complete(spark, root), FEATURES)


def mutual_information(spark: SparkSession, root: str) -> DataFrame:
    return se.mutual_information(_complete(spark, root), FEATURES)


def forest_importance(spark: SparkSession, root: str) -> DataFrame:
    return se.forest_importance(_complete(spark, root), FEATURES)


def blended_importance(spark: SparkSession, root: str) -> DataFrame:
    return se.blended_importance(_complete(spark, root), FEATURES)


def select_k_best(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return se.select_k_best(_complete(spark, root), FEATURES, k=k)


def _engineered(spark, root):
    # Fitted edges and statistics each read the customers again, so they are stored once.
    base = durable(_customers(spark, root))
    wide, families = fe.engineered(base)
    numeric = [f.name for f in wide.schema.fields
               if f.name not in ("RowNumber", "CustomerId", "Exited", "Surname", "Geography", "Gender")
               and f.dataType.typeName() in ("long", "integer", "double", "boolean")]
    wide = wide.withColumns({c: F.col(c).cast("double") for c in numeric})
    return base, wide, numeric, families


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per engineered column: the family that a fragment of its name tells, and its rank by ANOVA F
    among all numeric features (top ten flagged), with the column counts before and after."""
    base, wide, numeric, made = _engineered(spark, root)
    scores = se.anova_scores(se.complete_cases(wide, numeric), numeric)
    names = spark.createDataFrame([(name, fe.name_family(name)) for name in made], "column string, family string")
    return names.join(scores.withColumnRenamed("feature", "column"), "column", "left").select(
        "column", "family", "f_score",
        F.col("rank").alias("rank"), F.coalesce(F.col("rank") <= 10, F.lit(False)).alias("top_ten"),
        F.lit(len(base.columns)).alias("original_columns"), F.lit(len(wide.columns)).alias("engineered_columns"))


def engineer_features(spark: SparkSession, root: str, stage: str | None = None, top: int = 25) -> DataFrame:
    """Build the full feature set, rank features by blended importance, and write all features and the
    top ``top`` (with ids and label) as two stages. Returns the ranking."""
    _, wide, numeric, _ = _engineered(spark, root)
    target = stage or state_path(spark, "stages", "features", root=root)
    # The full feature table is built once and written; ranking and selection read the stored stage, so
    # neither recomputes the engineering plan.
    wide.write.mode("overwrite").parquet(target + "_all")
    stored = spark.read.parquet(target + "_all")
    ranking = se.blended_importance(se.complete_cases(stored, numeric), numeric).cache()
    keep = [r["feature"] for r in ranking.where(F.col("rank") <= top).select("feature").collect()]
    stored.select("CustomerId", *keep, "Exited").write.mode("overwrite").parquet(target + "_selected")
    return ranking


# --- explanations of the stand-in additive score ------------------------------

def _attributions(spark, root):
    return xp.additive_attributions(_customers(spark, root))


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    return _attributions(spark, root)


def global_importance(spark: SparkSession, root: str) -> DataFrame:
    return xp.global_importance(_attributions(spark, root))


def dependence(spark: SparkSession, root: str) -> DataFrame:
    return xp.dependence(_attributions(spark, root))


def local_explanation(spark: SparkSession, root: str) -> DataFrame:
    return xp.local_explanation(_attributions(spark, root))


def driver_actions(spark: SparkSession, root: str) -> DataFrame:
    return xp.driver_actions(_attributions(spark, root))


# --- stand-in segment reports ------------------------------------------------

def _segmented(spark, root, labelled=False):
    df = _customers(spark, root, labelled=labelled)
    return df.withColumns({"Geography": tidy_category("Geography"), "Gender": tidy_category("Gender"),
                           "segment": sg.stand_in_segment()})


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return sg.segment_profiles(_segmented(spark, root))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    return sg.segment_mix(_segmented(spark, root))


def relative_means(spark: SparkSession, root: str) -> DataFrame:
    return sg.relative_means(_segmented(spark, root))


def churn_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return sg.churn_by_segment(_segmented(spark, root, labelled=True))


def segment_actions(spark: SparkSession, root: str) -> DataFrame:
    return sg.segment_actions(sg.segment_profiles(_segmented(spark, root)))


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    df = _segmented(spark, root)
    points, _ = sg.standardize(df)
    points = points.join(df.select("CustomerId", "segment"), "CustomerId")
    return sg.silhouette(points, sg.SEGMENT_COLUMNS)


def project_2d(spark: SparkSession, root: str) -> DataFrame:
    points, _ = sg.standardize(_customers(spark, root))
    return sg.project_2d(points, sg.SEGMENT_COLUMNS)


# Reference SQL (DuckDB) used to test the jobs above.
CUSTOMERS_SQL = """
SELECT * FROM bank_customers WHERE CustomerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber DESC) = 1
"""

RATIO_FEATURES_SQL = """
WITH c AS ({c})
SELECT CustomerId, Balance / nullif(Tenure + 1, 0) AS TenureBalanceRatio,
  Balance / nullif(EstimatedSalary + 1, 0) AS BalanceToSalary, CreditScore / nullif(Age, 0) AS CreditScoreToAge,
  Tenure / nullif(Age, 0) AS TenureToAge, NumOfProducts / nullif(Tenure + 1, 0) AS ProductsPerTenure,
  Balance / nullif(NumOfProducts, 0) AS BalancePerProduct, Age - Tenure AS AgeWhenJoined
FROM c
""".replace("{c}", CUSTOMERS_SQL)

FIXED_BINS_SQL = """
WITH c AS ({c}), b AS (SELECT CustomerId,
  CASE WHEN Age > 0 AND Age <= 30 THEN 0 WHEN Age > 30 AND Age <= 40 THEN 1 WHEN Age > 40 AND Age <= 50 THEN 2
       WHEN Age > 50 AND Age <= 60 THEN 3 WHEN Age > 60 AND Age <= 100 THEN 4 ELSE -1 END AS AgeGroup,
  CASE WHEN CreditScore > 0 AND CreditScore <= 580 THEN 0 WHEN CreditScore > 580 AND CreditScore <= 670 THEN 1
       WHEN CreditScore > 670 AND CreditScore <= 740 THEN 2 WHEN CreditScore > 740 AND CreditScore <= 850 THEN 3
       ELSE -1 END AS CreditScoreGroup FROM c)
SELECT CustomerId, AgeGroup::INT AS AgeGroup, CreditScoreGroup::INT AS CreditScoreGroup,
  CASE AgeGroup WHEN 0 THEN 'Young' WHEN 1 THEN 'Adult' WHEN 2 THEN 'MiddleAge' WHEN 3 THEN 'Senior'
    WHEN 4 THEN 'Elder' END AS AgeGroup_label,
  (AgeGroup = 0)::INT AS AgeGroup_Young, (AgeGroup = 1)::INT AS AgeGroup_Adult, (AgeGroup = 2)::INT AS AgeGroup_MiddleAge,
  (AgeGroup = 3)::INT AS AgeGroup_Senior, (AgeGroup = 4)::INT AS AgeGroup_Elder
FROM b
""".replace("{c}", CUSTOMERS_SQL)

ANOVA_SCORES_SQL = """
WITH c AS ({c}), k AS (SELECT * FROM c WHERE Exited IS NOT NULL AND CreditScore IS NOT NULL AND Age IS NOT NULL
  AND Tenure IS NOT NULL AND Balance IS NOT NULL AND NumOfProducts IS NOT NULL AND HasCrCard IS NOT NULL
  AND IsActiveMember IS NOT NULL AND EstimatedSalary IS NOT NULL),
l AS (UNPIVOT (SELECT Exited, CreditScore::DOUBLE AS CreditScore, Age::DOUBLE AS Age, Tenure::DOUBLE AS Tenure,
    Balance, NumOfProducts::DOUBLE AS NumOfProducts, HasCrCard::DOUBLE AS HasCrCard,
    IsActiveMember::DOUBLE AS IsActiveMember, EstimatedSalary FROM k)
  ON COLUMNS(* EXCLUDE (Exited)) INTO NAME feature VALUE v),
g AS (SELECT feature, Exited, count(*) AS n, avg(v) AS m, var_pop(v) AS var FROM l GROUP BY 1, 2),
t AS (SELECT feature, sum(n) AS tot, count(*) AS grp, sum(n * m) / sum(n) AS grand FROM g GROUP BY 1),
f AS (SELECT g.feature, CASE WHEN any_value(grp) < 2 OR sum(n * var) = 0 THEN NULL ELSE
    (sum(n * (m - grand) * (m - grand)) / (any_value(grp) - 1)) / (sum(n * var) / (any_value(tot) - any_value(grp))) END AS f_score
  FROM g JOIN t USING (feature) GROUP BY g.feature)
SELECT feature, f_score, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature)::INT AS rank FROM f
""".replace("{c}", CUSTOMERS_SQL)

SHAPLEY_VALUES_SQL = """
WITH c AS ({c}), k AS (SELECT CustomerId, IsActiveMember::DOUBLE AS a, NumOfProducts::DOUBLE AS p, Age::DOUBLE AS g,
    0.30 * (1 - IsActiveMember) AS ta, 0.08 * (4 - NumOfProducts) AS tp, (((Age - 18) % 36 + 36) % 36) / 100.0 AS tg
  FROM c WHERE IsActiveMember IS NOT NULL AND NumOfProducts IS NOT NULL AND Age IS NOT NULL),
m AS (SELECT avg(ta) AS ma, avg(tp) AS mp, avg(tg) AS mg FROM k)
SELECT CustomerId, 'IsActiveMember' AS feature, a AS value, ta - ma AS attribution, 0.05 + ma + mp + mg AS base_value FROM k, m
UNION ALL SELECT CustomerId, 'NumOfProducts', p, tp - mp, 0.05 + ma + mp + mg FROM k, m
UNION ALL SELECT CustomerId, 'Age', g, tg - mg, 0.05 + ma + mp + mg FROM k, m
""".replace("{c}", CUSTOMERS_SQL)

SEGMENT_PROFILES_SQL = """
WITH c AS ({c}), s AS (SELECT *, (2 * coalesce(Balance > 100000, false)::INT + coalesce(Age > 40, false)::INT)::INT AS segment FROM c)
SELECT segment, count(*) AS customers, 100.0 * count(*) / (SELECT count(*) FROM s) AS pct, 100 * avg(Exited) AS churn_rate,
  avg(CreditScore) AS mean_credit_score, avg(Age) AS mean_age, avg(Tenure) AS mean_tenure, avg(Balance) AS mean_balance,
  avg(NumOfProducts) AS mean_products, avg(EstimatedSalary) AS mean_salary, 100 * avg(IsActiveMember) AS active_pct,
  100 * avg(HasCrCard) AS card_pct
FROM s GROUP BY segment
""".replace("{c}", CUSTOMERS_SQL)

CHURN_BY_SEGMENT_SQL = """
WITH c AS ({c}), s AS (SELECT *, (2 * coalesce(Balance > 100000, false)::INT + coalesce(Age > 40, false)::INT)::INT AS segment
  FROM c WHERE Exited IS NOT NULL)
SELECT segment, count(*) AS customers, count(*) FILTER (WHERE Exited = 1) AS churned,
  count(*) FILTER (WHERE Exited = 0) AS retained, 100.0 * count(*) FILTER (WHERE Exited = 1) / count(*) AS churn_rate
FROM s GROUP BY segment
""".replace("{c}", CUSTOMERS_SQL)
