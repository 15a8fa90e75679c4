import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from retention.functions.ranks import cumulative, exact_quantiles, quantile_columns


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # Made-up values with heavy ties (a third of the rows share one value) and nulls.
    vals = np.concatenate([np.zeros(300), rng.normal(50, 20, 600).round(1), [1e6]])
    pdf = pd.DataFrame({"g": ["a"] * 450 + ["b"] * 451, "v": vals})
    pdf.loc[5, "v"] = None
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, part in pdf.groupby("g"):
        x = part["v"].dropna().to_numpy()
        for q in probs:
            assert abs(got[(g, q)] - np.quantile(x, q)) < 1e-9


def test_exact_quantiles_ungrouped_small(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 100, 200]], "v double")
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, [], "v", [0.25, 0.75]).collect()}
    assert got == {0.25: 2.5, 0.75: 52.5}


def test_cumulative_descending_with_ties(spark):
    pdf = pd.DataFrame({"k": [0.1, 0.5, 0.5, 0.9, 0.3] * 40, "w": [1] * 200})
    df = spark.createDataFrame(pdf).groupBy("k").sum("w").withColumnRenamed("sum(w)", "w")
    rows = {r["k"]: r["cum_w"] for r in cumulative(df, [], "k", ["w"], descending=True, buckets=3).collect()}
    assert rows == {0.9: 40, 0.5: 120, 0.3: 160, 0.1: 200}


def test_quantile_columns_match_numpy(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500).astype(str), "v": rng.exponential(10, 500).round(2)})
    got = {r["g"]: r for r in quantile_columns(spark.createDataFrame(pdf), ["g"], "v",
                                               {"a": 0.1, "b": 0.5, "c": 0.95}).collect()}
    assert set(got) == set(pdf.g)
    for g, part in pdf.groupby("g"):
        assert np.allclose([got[g]["a"], got[g]["b"], got[g]["c"]], np.quantile(part.v, [0.1, 0.5, 0.95]))


def test_quantiles_of_overlapping_groups(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"fold": rng.integers(0, 3, 600), "v": rng.exponential(10, 600).round(1)})
    df = spark.createDataFrame(pdf).withColumn("others", F.filter(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: k != F.col("fold")))
    got = {(r["others"], r["q"]): r for r in exact_quantiles(df, [], "v", [0.1, 0.5, 1.0], shared="others").collect()}
    assert len(got) == 9
    for (fold, q), row in got.items():
        rest = pdf.v[pdf.fold != fold]
        assert row["n"] == len(rest) and abs(row["quantile"] - np.quantile(rest, q)) < 1e-9


def shuffled_rows(frame):
    """Rows that each shuffle of a collected frame has written."""
    sizes, waiting = [], [frame._jdf.queryExecution().executedPlan()]
    while waiting:
        plan = waiting.pop()
        written, kind = plan.metrics().get("shuffleRecordsWritten"), plan.getClass().getSimpleName()
        sizes += [written.get().value()] if written.isDefined() else []
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(plan.plan())
        waiting += [plan.children().apply(k) for k in range(plan.children().size())]
    return sizes


def test_quantiles_shuffle_few_rows(spark, tmp_path):
    spark.range(40_000).select((F.xxhash64("id") % 1_000_000_007).alias("v")).write.parquet(f"{tmp_path}/values")
    found = exact_quantiles(spark.read.parquet(f"{tmp_path}/values"), [], "v", [0.5])
    assert len(found.collect()) == 1
    assert 0 < max(shuffled_rows(found)) < 2_000


def test_plan_of_quantiles_does_not_grow_with_their_number(spark):
    """Code that spells out a comparison for each edge gets too long to be compiled."""
    values = spark.range(100).select(F.col("id").cast("double").alias("v"))
    plan = lambda probs: exact_quantiles(values, [], "v", probs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan([0.5]).count("_edges") == plan([k / 10 for k in range(1, 10)]).count("_edges")
