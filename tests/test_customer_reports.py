import math

import numpy as np
import pytest

from retention.plans import customer_reports as cr
from tests.oracle import assert_same, duck

CASES = [
    (cr.churn_by, cr.CHURN_BY_SQL),
    (cr.value_counts, cr.VALUE_COUNTS_SQL),
    (cr.churn_by_age_band, cr.CHURN_BY_AGE_BAND_SQL),
    (cr.group_profile, cr.GROUP_PROFILE_SQL),
    (cr.rule_cohorts, cr.RULE_COHORTS_SQL),
    (cr.numeric_summary, cr.NUMERIC_SUMMARY_SQL),
    (cr.missing_report, cr.MISSING_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_outlier_examples(spark):
    from retention.operators.explore import outliers_iqr, outliers_mad
    rows = [(i + 1, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100, 200])]
    df = spark.createDataFrame(rows, "RowNumber long, Age double")
    iqr = outliers_iqr(df, ["Age"]).collect()
    assert sorted(r.value for r in iqr) == [100.0, 200.0]
    assert (iqr[0].lower, iqr[0].upper) == (-22.5, 77.5)
    mad = outliers_mad(df, ["Age"]).collect()
    assert sorted(r.value for r in mad) == [100.0, 200.0]


def test_histogram_and_density_shapes(spark, sf01):
    h = cr.histogram(spark, sf01)
    assert h.count() == 5 * 2 * 20
    d = cr.density(spark, sf01).where("column = 'Age' AND Exited = 0").orderBy("point").collect()
    assert len(d) == 100
    xs = np.array([r.x for r in d])
    area = np.trapezoid([r.density for r in d], xs)
    assert 0.8 < area < 1.05


def test_box_stats_against_numpy(spark, sf01):
    import pandas as pd
    pdf = pd.read_parquet(f"{sf01}/bank_customers.parquet")
    pdf = pdf[pdf.CustomerId.notna()].sort_values("RowNumber").groupby("CustomerId").tail(1)
    got = {(r.column, r.Exited): r for r in cr.box_stats(spark, sf01).collect()}
    for (col, ex), r in got.items():
        x = pdf.loc[pdf.Exited == ex, col].dropna().to_numpy(dtype=float)
        q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.outliers == int(((x < lo) | (x > hi)).sum())
        assert r.lower_whisker == x[x >= lo].min() and r.upper_whisker == x[x <= hi].max()


def test_correlations_symmetric(spark, sf01):
    rows = cr.correlation_matrix(spark, sf01).collect()
    assert len(rows) == 81
    m = {(r.column_a, r.column_b): r.correlation for r in rows}
    assert all(m[(a, b)] == m[(b, a)] for a, b in m)
    ranks = cr.label_correlations(spark, sf01).orderBy("rank").collect()
    assert [r.rank for r in ranks] == list(range(1, 9))


def test_sample_is_repeatable(spark, sf01):
    a = {r.CustomerId for r in cr.sample_customers(spark, sf01, n=50).collect()}
    b = {r.CustomerId for r in cr.sample_customers(spark, sf01, n=50).collect()}
    c = {r.CustomerId for r in cr.sample_customers(spark, sf01, n=50, seed=7).collect()}
    assert a == b and len(a) == 50 and a != c


def test_profiles_run(spark, odd_root):
    for job in (cr.quality_report, cr.categorical_summary, cr.column_info, cr.approx_column_info,
                cr.check_processed, cr.approx_numeric_summary, cr.key_insights, cr.crosstab, cr.rate_pivot,
                cr.outlier_report):
        assert job(spark, odd_root).count() > 0


def test_approx_distinct_exact_when_small(spark, sf01):
    exact = {r.column: r.distinct_count for r in cr.column_info(spark, sf01).collect()}
    approx = {r.column: r.approx_distinct for r in cr.approx_column_info(spark, sf01).collect()}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n


def _expected_checks(pdf):
    ids = pdf["CustomerId"]
    groups = ids.nunique(dropna=True) + (1 if ids.isna().any() else 0)
    exited = pdf["Exited"].dropna()
    churn = exited.mean() if len(exited) else float("nan")
    return {
        "missing_columns": 0,
        "duplicate_customer_id": len(pdf) - groups,
        "empty_table": int(len(pdf) == 0),
        "credit_score_range": int(((pdf.CreditScore < 300) | (pdf.CreditScore > 900)).sum()),
        "age_range": int(((pdf.Age < 18) | (pdf.Age > 100)).sum()),
        "unknown_geography": int((pdf.Geography.notna() & ~pdf.Geography.isin(["France", "Germany", "Spain"])).sum()),
        "unknown_gender": int((pdf.Gender.notna() & ~pdf.Gender.isin(["Male", "Female"])).sum()),
        "too_many_rows": int(len(pdf) > 50000),
        "negative_balance": int((pdf.Balance < 0).sum()),
        "churn_rate": int(churn < 0.05 or churn > 0.5),
    }


@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_ingest_checks_and_gate(spark, request, tmp_path, which):
    import os

    import pandas as pd
    root = request.getfixturevalue(which)
    pdf = pd.read_parquet(os.path.join(root, "bank_customers.parquet"))
    stage = str(tmp_path / "interim")
    got = {r.check: (r.severity, r.failed_rows, r.passed) for r in cr.ingest_customers(spark, root, stage).collect()}
    expected = _expected_checks(pdf)
    assert {k: v[1] for k, v in got.items()} == expected
    assert all(v[2] == (v[1] == 0) for v in got.values())
    errors = sum(got[k][1] for k in got if got[k][0] == "error")
    assert os.path.isdir(stage) == (errors == 0)
    if errors == 0:
        assert spark.read.parquet(stage).count() == len(pdf)
        assert spark.read.parquet(stage + "_null_counts").count() == len(pdf.columns)


def test_ingest_writes_stage_for_clean_export(spark, tmp_path):
    import os

    from retention.sources.tables import CUSTOMER_SCHEMA
    # Made-up clean export: two customers that pass every error check.
    rows = [(1, 101, "A", 600, "France", "Male", 40, 3, 0.0, 2, 1, 0, 5e4, 1),
            (2, 102, "B", 700, "Spain", "Female", 30, 5, 1e4, 1, 0, 1, 6e4, 0)]
    root = str(tmp_path / "export")
    spark.createDataFrame(rows, CUSTOMER_SCHEMA).write.parquet(os.path.join(root, "bank_customers.parquet"))
    stage = str(tmp_path / "interim")
    checks = {r.check: r.failed_rows for r in cr.ingest_customers(spark, root, stage).collect()}
    assert checks["churn_rate"] == 0 and sum(checks.values()) == 0
    assert spark.read.parquet(stage).count() == 2


@pytest.mark.parametrize("which", ["sf01", "odd_root"])
def test_correlations_match_pairwise_complete_pandas(spark, request, which):
    import pandas as pd
    root = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{root}/bank_customers.parquet")
    pdf = pdf[pdf.CustomerId.notna()].sort_values("RowNumber").groupby("CustomerId").tail(1)
    cols = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
            "EstimatedSalary", "Exited"]
    x = pdf[cols].astype(float)
    expected = x.corr(min_periods=2)
    for r in cr.correlation_matrix(spark, root).collect():
        both = x[[r.column_a, r.column_b]].dropna()
        assert r.n == len(both)
        e = expected.loc[r.column_a, r.column_b]
        if r.correlation is None:
            assert len(both) < 2 or both[r.column_a].std() == 0 or both[r.column_b].std() == 0 or pd.isna(e)
        else:
            assert math.isclose(r.correlation, e, rel_tol=1e-9, abs_tol=1e-12)
