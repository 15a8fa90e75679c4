import math

import numpy as np
import pandas as pd
import pytest

from retention.plans import feature_jobs as fj
from tests.oracle import assert_same, duck

CASES = [
    (fj.ratio_features, fj.RATIO_FEATURES_SQL),
    (fj.fixed_bins, fj.FIXED_BINS_SQL),
    (fj.anova_scores, fj.ANOVA_SCORES_SQL),
    (fj.shapley_values, fj.SHAPLEY_VALUES_SQL),
    (fj.segment_profiles, fj.SEGMENT_PROFILES_SQL),
    (fj.churn_by_segment, fj.CHURN_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def _customers(root):
    pdf = pd.read_parquet(f"{root}/bank_customers.parquet")
    return pdf[pdf.CustomerId.notna()].sort_values("RowNumber").groupby("CustomerId").tail(1)


def test_quantile_bins_against_numpy(spark, sf01):
    pdf = _customers(sf01)
    got = {r.CustomerId: r.BalanceGroup for r in fj.quantile_bins(spark, sf01).collect()}
    x = pdf.Balance.dropna().to_numpy()
    edges = sorted(set(np.quantile(x, [0, .2, .4, .6, .8, 1])))
    inner = edges[1:-1]
    for cid, bal in zip(pdf.CustomerId, pdf.Balance):
        want = -1 if pd.isna(bal) else sum(bal > e for e in inner)
        assert got[cid] == want


def test_balance_categories_indicators(spark, sf01):
    rows = fj.balance_categories(spark, sf01).collect()
    for r in rows:
        flags = [r.BalanceCategory_Zero, r.BalanceCategory_Low, r.BalanceCategory_Medium, r.BalanceCategory_High,
                 r.BalanceCategory_VeryHigh]
        assert sum(flags) == (0 if r.BalanceCategory is None else 1)
    assert {r.BalanceCategory_num for r in rows if r.BalanceCategory == "Zero"} == {4}


def test_mutual_information_and_blend(spark, sf01):
    mi = {r.feature: r.mutual_info for r in fj.mutual_information(spark, sf01).collect()}
    assert len(mi) == 8 and all(v >= 0 for v in mi.values())
    blend = fj.blended_importance(spark, sf01).collect()
    top_f = [r for r in blend if r.f_norm == 1.0]
    assert len(top_f) == 1
    for r in blend:
        parts = [p for p in (r.mutual_info, r.f_norm, r.forest_importance) if p is not None]
        assert min(parts) - 1e-12 <= r.importance <= max(parts) + 1e-12
    assert abs(sum(r.forest_importance for r in blend) - 1) < 1e-6


def test_local_explanation_adds_up(spark, sf01):
    shap = {(r.CustomerId, r.feature): r for r in fj.shapley_values(spark, sf01).collect()}
    last = {}
    for r in fj.local_explanation(spark, sf01).collect():
        if r.CustomerId not in last or r.line > last[r.CustomerId].line:
            last[r.CustomerId] = r
    pdf = _customers(sf01).dropna(subset=["IsActiveMember", "NumOfProducts", "Age"])
    for cid, a, p, g in zip(pdf.CustomerId, pdf.IsActiveMember, pdf.NumOfProducts, pdf.Age):
        score = 0.05 + 0.3 * (1 - a) + 0.08 * (4 - p) + ((g - 18) % 36) / 100
        assert math.isclose(last[cid].cumulative, score, abs_tol=1e-9)
    assert len(fj.global_importance(spark, sf01).collect()) == 3
    assert fj.driver_actions(spark, sf01).count() >= 3


def test_silhouette_matches_brute_force(spark, sf001):
    got = {r.segment: r for r in fj.silhouette(spark, sf001).collect()}
    pdf = _customers(sf001)
    cols = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]
    x = pdf[cols].astype(float)
    x = x.fillna(x.median())
    z = ((x - x.mean()) / x.std(ddof=0)).fillna(0).to_numpy()
    seg = (2 * (pdf.Balance > 100000).astype(int) + (pdf.Age > 40).astype(int)).to_numpy()
    d = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(z)):
        own = seg == seg[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, seg == t].mean() for t in set(seg) if t != seg[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(got[-1].silhouette, float(np.mean(s)), rel_tol=1e-9)


def test_project_2d_laws(spark, sf01):
    rows = fj.project_2d(spark, sf01).collect()
    pc1 = np.array([r.pc1 for r in rows])
    pc2 = np.array([r.pc2 for r in rows])
    assert abs(pc1.mean()) < 1e-9 and abs(pc2.mean()) < 1e-9
    assert abs(np.corrcoef(pc1, pc2)[0, 1]) < 1e-6
    assert rows[0].explained1 >= rows[0].explained2


def test_other_feature_jobs_run(spark, odd_root):
    for job in (fj.behaviour_features, fj.polynomial_interactions, fj.zscore_log_features, fj.select_k_best,
                fj.segment_mix, fj.relative_means, fj.segment_actions, fj.dependence, fj.feature_summary):
        assert job(spark, odd_root).count() > 0


def test_engineer_features_writes_stages(spark, sf001, tmp_path):
    stage = str(tmp_path / "features")
    ranking = {r.feature: r["rank"] for r in fj.engineer_features(spark, sf001, stage, top=5).collect()}
    stored = spark.read.parquet(stage + "_all")
    selected = spark.read.parquet(stage + "_selected")
    chosen = [f for f, r in sorted(ranking.items(), key=lambda kv: kv[1]) if r <= 5]
    assert selected.columns == ["CustomerId", *chosen, "Exited"]
    assert stored.count() == selected.count() == fj._customers(spark, sf001).count()
    assert sorted(ranking.values()) == list(range(1, len(ranking) + 1))
