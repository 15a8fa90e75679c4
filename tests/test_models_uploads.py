import math

import pytest
from retention.plans import model_jobs as mj

# Made-up upload lines for the test: padded, lower-case and reordered header with an extra column,
# Windows line ends, a blank line, a short line, a decimal integer, bad numbers and categories.
LINES = [
    ("u1", 1, " creditscore , Geography,GENDER,Age,Tenure,Balance,NumOfProducts,HasCrCard,IsActiveMember,"
              "EstimatedSalary,Comment\r"),
    ("u1", 2, "600, france ,Male,41.0,3,1000.5,2,1,0,50000,ok\r"),
    ("u1", 3, "   "),
    ("u1", 4, "200,Spain,F,17,11,-5,0,2,1,0"),
    ("u1", 5, "abc,Italy,Female,40.5,3"),
    ("u2", 1, "Age,CreditScore"),
    ("u2", 2, "30,700"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "upload_id string, line_no long, line string")


def test_upload_jobs_on_tables(spark, sf01):
    norm = mj.normalize_upload(spark, sf01)
    val = mj.validate_upload_records(spark, sf01)
    assert norm.count() == val.count() > 0
    assert val.where("valid").count() > 0 and val.where("NOT valid").count() > 0


def test_split_quota_and_weights(spark, sf01):
    split = mj.stratified_split(spark, sf01)
    counts = {(r.Exited, r.part): r["count"] for r in split.groupBy("Exited", "part").count().collect()}
    for c in (0, 1):
        n = counts[(c, "test")] + counts[(c, "train")]
        assert counts[(c, "test")] == math.floor(0.2 * n + 0.5)
    again = {r.CustomerId: r.part for r in mj.stratified_split(spark, sf01).collect()}
    assert again == {r.CustomerId: r.part for r in split.collect()}
    other = {r.CustomerId: r.part for r in mj.stratified_split(spark, sf01, seed=7).collect()}
    assert other != again
    w = mj.class_weights(spark, sf01).collect()
    n = sum(r.customers for r in w)
    assert all(abs(r.weight * r.customers - n / 2) < 1e-6 for r in w)


def test_logistic_laws(spark, sf01):
    a = {r.term: r.coefficient for r in mj.fit_logistic(spark, sf01).collect()}
    assert a["IsActiveMember"] < 0 and "intercept" in a and len(a) == 12
    b = {r.term: r.coefficient for r in mj.fit_logistic(spark, sf01).collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_clean_customers_gate(spark, odd_root):
    df = mj.clean_customers(spark, odd_root)
    assert df.columns == ["CustomerId", "CreditScore_scaled", "Age_scaled", "Tenure_scaled", "Balance_scaled",
                          "NumOfProducts_scaled", "EstimatedSalary_scaled", "Geography_Germany", "Geography_Spain",
                          "Gender_Male", "HasCrCard", "IsActiveMember", "Exited"]
    assert df.dropna().count() == df.count() == df.select("CustomerId").distinct().count()


def test_tune_models_small_grid(spark, sf001):
    from retention.operators import training as tr
    grids = {"forest": {"num_trees": [5], "max_depth": [3, None], "min_split": [2, 5], "min_leaf": [1]},
             "boosted": {"num_trees": [3], "max_depth": [2], "learning_rate": [0.1], "row_sample": [0.8, 1.0],
                         "column_sample": [1.0]}}
    rows = mj.tune_models(spark, sf001, grids).collect()
    assert len(rows) == 6
    for kind in ("forest", "boosted"):
        mine = [r for r in rows if r.model == kind]
        assert sum(r.best for r in mine) == 1
        top = max(r.cv_auc for r in mine)
        assert next(r for r in mine if r.best).cv_auc == top
        assert next(r for r in mine if r.cv_auc == top).best
        assert all(0.0 <= r.cv_auc <= 1.0 for r in mine)
    forest = [r for r in rows if r.model == "forest"]
    # Settings differing only in the minimum split share one fit.
    assert forest[0].cv_auc == forest[1].cv_auc and forest[2].cv_auc == forest[3].cv_auc
    assert [r.max_depth for r in forest] == [3, 3, None, None] and forest[0].learning_rate is None
    # A setting re-scored directly gives the same mean fold AUC.
    train, _, _ = mj._split_prepared(spark, sf001, 42)
    direct = tr.fold_aucs(tr.prepared_folds(train, 3, 42), "boosted", 42, num_trees=3, max_depth=2,
                          learning_rate=0.1, row_sample=1.0, column_sample=1.0)
    boosted = [r for r in rows if r.model == "boosted"]
    assert math.isclose(boosted[1].cv_auc, sum(a for _, _, a in direct) / 3, rel_tol=1e-12)


def _silhouette(z, seg):
    import numpy as np
    d = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    out = []
    for i in range(len(z)):
        own = seg == seg[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, seg == t].mean() for t in set(seg) if t != seg[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_tree_importances_prepare_customers_once(spark, sf001, monkeypatch):
    from retention.operators import training as tr
    splits, prepare, fit = [], mj._split_prepared, tr.fit_model
    monkeypatch.setattr(mj, "_split_prepared", lambda *args: splits.append(args) or prepare(*args))
    monkeypatch.setattr(tr, "fit_model", lambda kind, ready: fit(kind, ready, num_trees=3, max_depth=3))
    rows = mj.tree_importances(spark, sf001).collect()
    assert len(splits) == 1
    for kind in ("forest", "boosted"):
        mine = [r for r in rows if r.model == kind]
        assert [r.rank for r in mine] == list(range(1, len(tr.MODEL_FEATURES) + 1))
        assert math.isclose(sum(r.importance for r in mine), 1.0)


def test_calibration_fits_its_models_side_by_side(spark, sf001, monkeypatch):
    import threading

    from retention.operators import training as tr
    # Lets a fit begin only when the other three wait as well.
    together, fit = threading.Barrier(4, timeout=120), tr.fit_model
    monkeypatch.setattr(tr, "fit_model", lambda *args, **params: together.wait() is not None and fit(*args, **params))
    rows = mj.calibrate_model(spark, sf001, kind="logistic").collect()
    assert rows and all(0 <= r.raw_probability <= 1 and 0 <= r.calibrated_probability <= 1 for r in rows)
