import pytest


def test_binary_metrics_example_counts(spark):
    from retention.operators.evaluation import binary_metrics
    # Made-up scores: tn 8, fp 1, fn 0, tp 6.
    rows = [(0, 0.1)] * 8 + [(0, 0.9)] + [(1, 0.8)] * 6
    df = spark.createDataFrame(rows, "Exited long, churn_probability double")
    r = binary_metrics(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (8, 1, 0, 6)
    assert abs(r.accuracy - 14 / 15) < 1e-12 and abs(r.precision - 6 / 7) < 1e-12
    assert r.recall == 1.0 and abs(r.f1 - 12 / 13) < 1e-12
