"""Exploratory reports over the one-row-per-customer view.

Statistics that parameterize a report (quartiles, ranges) are computed by a
distributed aggregate and brought back as a handful of numbers, like a fitted
model; the row-level work then runs as plain column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.exprs import count_if, pct, ratio
from retention.functions.ranks import melt, quantile_columns

CATEGORY_COLUMNS = ["Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited"]
CHURN_BY_COLUMNS = ["Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember"]
CROSSTAB_COLUMNS = ["Geography", "Gender", "NumOfProducts", "IsActiveMember", "Tenure"]
HISTOGRAM_COLUMNS = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary"]
DENSITY_COLUMNS = ["CreditScore", "Age", "Balance", "EstimatedSalary"]
BOX_COLUMNS = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]
CORRELATION_COLUMNS = [
    "CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary",
    "Exited",
]


def quantiles_of(df: DataFrame, columns: list[str], probs: dict[str, float]) -> dict[str, dict[str, float]]:
    """Exact interpolated quantiles of several columns: {column: {name: value}}."""
    long = melt(df, [], columns)
    rows = quantile_columns(long, ["column"], "value", probs).collect()
    out = {c: {name: None for name in probs} for c in columns}
    for r in rows:
        out[r["column"]] = {name: r[name] for name in probs}
    return out


def _stacked_text(df: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    """(column, value as text) pairs for each listed column, with ``extra`` columns kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*extra, F.explode(pairs).alias("_p")).select(*extra, "_p.attribute", "_p.value")


def value_counts(customers: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    counts = _stacked_text(customers, columns, []).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("attribute"))
    return counts.select(F.col("attribute").alias("column"), "value", "count",
                         (F.col("count") * F.lit(100.0) / total).alias("pct"))


def churn_by(customers: DataFrame, columns: list[str] = CHURN_BY_COLUMNS) -> DataFrame:
    """Customers, churners and churn % per value of several attributes, in one scan and one shuffle."""
    return _stacked_text(customers, columns, ["Exited"]).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("customers"), count_if(F.col("Exited") == 1).alias("churners")
    ).withColumn("churn_rate", pct(F.col("churners"), F.col("customers")))


def crosstab(customers: DataFrame, columns: list[str] = CROSSTAB_COLUMNS) -> DataFrame:
    return _stacked_text(customers, columns, ["Exited"]).groupBy("attribute", "value").agg(
        count_if(F.col("Exited") == 0).alias("retained"), count_if(F.col("Exited") == 1).alias("churned"))


# Right-closed age bands for churn reporting.
AGE_BANDS = [(0, 30, "18-30"), (30, 40, "31-40"), (40, 50, "41-50"), (50, 60, "51-60"), (60, 100, "60+")]


def churn_by_age_band(customers: DataFrame) -> DataFrame:
    age = F.col("Age")
    aggs = []
    for lo, hi, name in AGE_BANDS:
        inside = (age > lo) & (age <= hi)
        aggs += [count_if(inside).alias(f"n_{lo}"), count_if(inside & (F.col("Exited") == 1)).alias(f"c_{lo}")]
    wide = customers.agg(*aggs)
    bands = F.array(*[
        F.struct(F.lit(name).alias("band"), F.col(f"n_{lo}").alias("customers"), F.col(f"c_{lo}").alias("churners"))
        for lo, hi, name in AGE_BANDS
    ])
    return wide.select(F.explode(bands).alias("b")).select("b.*").withColumn(
        "churn_rate", pct(F.col("churners"), F.col("customers")))


def rate_pivot(customers: DataFrame) -> DataFrame:
    g = F.lower(F.trim(F.col("Gender")))
    kept = customers.where(F.col("Geography").isNotNull() & g.isin("female", "male"))
    cells = []
    for name in ("Female", "Male"):
        mine = g == F.lit(name.lower())
        cells.append(pct(count_if(mine & (F.col("Exited") == 1)), count_if(mine)).alias(name))
    return kept.groupBy("Geography").agg(*cells)


def histogram(customers: DataFrame, columns: list[str] = HISTOGRAM_COLUMNS, bins: int = 20) -> DataFrame:
    """Equal-width counts per column and outcome; every bin listed."""
    ranges = customers.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in columns],
                           *[F.max(c).cast("double").alias(f"hi_{c}") for c in columns])
    stats = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
        for c in columns])).alias("s")).select("s.*")
    grid = stats.select(
        "column", "lo", "hi", F.explode(F.array(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))).alias("Exited")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    values = melt(customers.where(F.col("Exited").isNotNull()), ["Exited"], columns).where(
        F.col("value").isNotNull())
    binned = values.join(F.broadcast(stats), "column").select(
        "column", "Exited",
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("column", "Exited", "bin").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["column", "Exited", "bin"], "left").select(
        "column", "Exited", "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        (F.col("lo") + (F.col("bin") + F.lit(1)) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
    )


def density(customers: DataFrame, columns: list[str] = DENSITY_COLUMNS, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott-style bandwidth ``std * n^(-1/5)``.

    Values are counted per distinct value first, so the kernel sum runs once
    per (distinct value, grid point) instead of once per customer."""
    ranges = customers.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in columns],
                           *[F.max(c).cast("double").alias(f"hi_{c}") for c in columns])
    stats = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
        for c in columns])).alias("s")).select("s.*")
    values = melt(customers.where(F.col("Exited").isin(0, 1)), ["Exited"], columns).where(F.col("value").isNotNull())
    moments = values.groupBy("column", "Exited").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"))
    bandwidth = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = moments.select("column", "Exited", "n", bandwidth.alias("h"), "sd")
    grid = stats.select("column", "lo", "hi",
                        F.explode(F.array(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))).alias("Exited")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * step).select("column", "Exited", "point", "x")
    distinct = values.groupBy("column", "Exited", "value").agg(F.count(F.lit(1)).alias("w"))
    usable = params.where((F.col("n") >= 2) & (F.col("sd") > 0))
    weighted = distinct.join(F.broadcast(usable), ["column", "Exited"]).join(
        F.broadcast(grid), ["column", "Exited"])
    z = (F.col("x") - F.col("value")) / F.col("h")
    sums = weighted.groupBy("column", "Exited", "point").agg(
        F.sum(F.col("w") * F.exp(-(z * z) / F.lit(2.0))).alias("k"), F.first("n").alias("n"), F.first("h").alias("h"))
    dens = sums.select("column", "Exited", "point",
                       (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
    return grid.join(dens, ["column", "Exited", "point"], "left").select("column", "Exited", "point", "x", "density")


def box_stats(customers: DataFrame, columns: list[str] = BOX_COLUMNS) -> DataFrame:
    values = melt(customers.where(F.col("Exited").isNotNull()), ["Exited"], columns).where(F.col("value").isNotNull())
    quarts = quantile_columns(values, ["column", "Exited"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fenced = quarts.select("*", (F.col("q1") - F.lit(1.5) * iqr).alias("lo"), (F.col("q3") + F.lit(1.5) * iqr).alias("hi"))
    v = F.col("value")
    summary = values.join(F.broadcast(fenced), ["column", "Exited"]).groupBy("column", "Exited").agg(
        F.count(F.lit(1)).alias("count"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("outliers"),
    )
    return summary


def correlation_matrix(customers: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows.

    Each row becomes one (pair, x, y) row per unordered pair, grouped by pair
    with the stable co-moment aggregates (covar_samp, stddev_samp) rather than
    raw power sums. The grouping has one key per pair, so partial aggregation
    leaves a handful of rows per task before the shuffle. Null (not an error)
    for constant columns; each off-diagonal result is emitted for both orders."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                               F.col(b).cast("double").alias("y")) for a, b in pairs])
    long = customers.select(F.inline(cells)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cv"),
        F.stddev_samp("x").alias("sa"), F.stddev_samp("y").alias("sb"))
    usable = (F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0)
    diagonal = F.col("a") == F.col("b")
    corr = F.when(usable, F.when(diagonal, F.lit(1.0)).otherwise(F.try_divide(F.col("cv"), F.col("sa") * F.col("sb"))))

    def cell(x: str, y: str) -> Column:
        return F.struct(F.col(x).alias("column_a"), F.col(y).alias("column_b"), corr.alias("correlation"),
                        F.col("n").alias("n"))

    both = F.when(diagonal, F.array(cell("a", "b"))).otherwise(F.array(cell("a", "b"), cell("b", "a")))
    return stats.select(F.inline(both))


def label_correlations(customers: DataFrame, features: list[str] = CORRELATION_COLUMNS[:-1],
                       label: str = "Exited") -> DataFrame:
    pairs = correlation_matrix(customers, [*features, label]).where(
        (F.col("column_b") == label) & (F.col("column_a") != label))
    # One row per feature: ranking them in one window is cheap.
    ranked = Window.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature"))
    return pairs.select(
        F.col("column_a").alias("feature"), "correlation", F.abs("correlation").alias("abs_correlation"),
    ).withColumn("rank", F.row_number().over(ranked))


def group_profile(customers: DataFrame, by: str = "Geography") -> DataFrame:
    means = {"mean_age": "Age", "mean_credit_score": "CreditScore", "mean_balance": "Balance",
             "mean_salary": "EstimatedSalary"}
    prof = customers.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("Exited") == 1).alias("churners"),
        F.count("Exited").alias("_labelled"),
        *[F.avg(c).alias(name) for name, c in means.items()],
    )
    # One row per country: the window over all of them is tiny.
    everything = Window.partitionBy()
    rel = {name.replace("mean_", "rel_"): F.try_divide(F.col(name), F.max(name).over(everything)) for name in means}
    return prof.withColumn("churn_rate", pct(F.col("churners"), F.col("_labelled"))).withColumns(rel).select(
        by, "customers", "churners", "churn_rate", *means, *rel)


def rule_cohorts(customers: DataFrame) -> DataFrame:
    q = quantiles_of(customers, ["Balance", "EstimatedSalary"], {"p75": 0.75})
    bal, sal = q["Balance"]["p75"], q["EstimatedSalary"]["p75"]
    high_value = F.lit(False)
    if bal is not None:
        high_value = high_value | F.coalesce(F.col("Balance") > F.lit(bal), F.lit(False))
    if sal is not None:
        high_value = high_value | F.coalesce(F.col("EstimatedSalary") > F.lit(sal), F.lit(False))
    cohorts = {
        "HighValue": high_value,
        "HighlyActive": (F.col("IsActiveMember") == 1) & (F.col("NumOfProducts") >= 2) & (F.col("HasCrCard") == 1),
        "YoungCustomer": F.col("Age") <= 35,
        "SeniorCustomer": F.col("Age") >= 55,
    }
    aggs = [F.count(F.lit(1)).alias("_all")]
    for name, cond in cohorts.items():
        inside = F.coalesce(cond, F.lit(False))
        aggs += [
            count_if(inside).alias(f"{name}_n"),
            F.avg(F.when(inside, F.col("Exited").cast("double"))).alias(f"{name}_churn"),
            F.avg(F.when(inside, F.col("Age"))).alias(f"{name}_age"),
            F.avg(F.when(inside, F.col("Balance"))).alias(f"{name}_bal"),
            F.avg(F.when(inside, F.col("Tenure"))).alias(f"{name}_ten"),
        ]
    wide = customers.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(name).alias("cohort"), F.col(f"{name}_n").alias("customers"),
        pct(F.col(f"{name}_n"), F.col("_all")).alias("pct"),
        (F.col(f"{name}_churn") * F.lit(100.0)).alias("churn_rate"),
        F.col(f"{name}_age").alias("avg_age"), F.col(f"{name}_bal").alias("avg_balance"),
        F.col(f"{name}_ten").alias("avg_tenure")) for name in cohorts])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def key_insights(customers: DataFrame) -> DataFrame:
    p75 = quantiles_of(customers, ["Balance"], {"p75": 0.75})["Balance"]["p75"]
    churned = F.col("Exited") == 1
    fixed = {
        "overall": F.lit(True),
        "senior": F.col("Age") >= 55,
        "young": F.col("Age") <= 35,
        "active": F.col("IsActiveMember") == 1,
        "inactive": F.col("IsActiveMember") == 0,
        "zero_balance": F.col("Balance") == 0,
        "high_balance": (F.col("Balance") > F.lit(p75)) if p75 is not None else F.lit(False),
    }
    aggs = []
    for name, cond in fixed.items():
        aggs += [count_if(cond).alias(f"{name}_n"), count_if(cond & churned).alias(f"{name}_c")]
    wide = customers.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("insight"), F.col(f"{name}_n").alias("customers"), F.col(f"{name}_c").alias("_c"))
        for name in fixed])).alias("r")).select("r.*")
    keyed = F.array(
        F.when(F.col("NumOfProducts").isNotNull(), F.concat(F.lit("products_"), F.col("NumOfProducts").cast("string"))),
        F.when(F.col("Geography").isNotNull(), F.concat(F.lit("geography_"), F.col("Geography"))),
    )
    grouped = customers.select(churned.alias("_ch"), F.explode(keyed).alias("insight")).where(
        F.col("insight").isNotNull()).groupBy("insight").agg(
        F.count(F.lit(1)).alias("customers"), count_if(F.col("_ch")).alias("_c"))
    return wide.unionByName(grouped).select("insight", "customers", pct(F.col("_c"), F.col("customers")).alias(
        "churn_rate"))


def sample_n(customers: DataFrame, n: int = 1000, seed: int = 42, key: str = "CustomerId") -> DataFrame:
    """A repeatable uniform sample of exactly min(n, rows) rows.

    Rows are ordered by a seeded hash of the key, so the choice depends only on
    the seed and the keys, not on file layout; ``limit`` plans as a top-k."""
    order = F.xxhash64(F.lit(seed), F.col(key))
    return customers.orderBy(order, F.col(key)).limit(n)


# --- outliers ---------------------------------------------------------------

OUTLIER_COLUMNS = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]


def outlier_report(raw: DataFrame, columns: list[str] = OUTLIER_COLUMNS) -> DataFrame:
    """IQR (1.5) and z-score (3) outliers per column and rows flagged in any column; removes nothing."""
    q = quantiles_of(raw, columns, {"p25": 0.25, "p75": 0.75})
    moments = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    flags, aggs, bounds = {}, [F.count(F.lit(1)).alias("_rows")], {}
    for c in columns:
        p25, p75 = q[c]["p25"], q[c]["p75"]
        x = F.col(c).cast("double")
        if p25 is None:
            iqr_flag = F.lit(False)
            lo = hi = None
        else:
            lo, hi = p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25)
            iqr_flag = F.coalesce((x < F.lit(lo)) | (x > F.lit(hi)), F.lit(False))
        mean, sd = moments[f"m_{c}"], moments[f"s_{c}"]
        if sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
            z_flag = F.lit(False)
        else:
            z_flag = F.coalesce(F.abs(x - F.lit(mean)) / F.lit(sd) > F.lit(3.0), F.lit(False))
        bounds[c] = (lo, hi)
        flags[c] = iqr_flag | z_flag
        aggs += [F.count(c).alias(f"{c}_nn"), count_if(iqr_flag).alias(f"{c}_iqr"), count_if(z_flag).alias(f"{c}_z"),
                 count_if(flags[c]).alias(f"{c}_any")]
    anyflag = F.lit(False)
    for f in flags.values():
        anyflag = anyflag | f
    aggs.append(count_if(anyflag).alias("_any"))
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(bounds[c][0]).cast("double").alias("lower"),
                     F.lit(bounds[c][1]).cast("double").alias("upper"), F.col(f"{c}_iqr").alias("iqr_outliers"),
                     F.col(f"{c}_z").alias("z_outliers"), F.col(f"{c}_any").alias("outliers"),
                     pct(F.col(f"{c}_any"), F.col(f"{c}_nn")).alias("outlier_pct")) for c in columns]
    rows.append(F.struct(F.lit("_any").alias("column"), F.lit(None).cast("double").alias("lower"),
                         F.lit(None).cast("double").alias("upper"), F.lit(None).cast("bigint").alias("iqr_outliers"),
                         F.lit(None).cast("bigint").alias("z_outliers"), F.col("_any").alias("outliers"),
                         pct(F.col("_any"), F.col("_rows")).alias("outlier_pct")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def outliers_iqr(raw: DataFrame, columns: list[str] = OUTLIER_COLUMNS, k: float = 0.5) -> DataFrame:
    """Values strictly outside [p25 - k IQR, p75 + k IQR], one row per line and column."""
    q = quantiles_of(raw, columns, {"p25": 0.25, "p75": 0.75})
    fences = [
        F.struct(F.lit(c).alias("column"), F.lit(q[c]["p25"] - k * (q[c]["p75"] - q[c]["p25"])).alias("lower"),
                 F.lit(q[c]["p75"] + k * (q[c]["p75"] - q[c]["p25"])).alias("upper"))
        for c in columns if q[c]["p25"] is not None
    ]
    if not fences:
        return raw.select(F.col("RowNumber"), F.lit("").alias("column"), F.lit(0.0).alias("value"),
                          F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper")).limit(0)
    long = melt(raw, ["RowNumber"], [c for c in columns if q[c]["p25"] is not None])
    bounds = raw.sparkSession.range(1).select(F.explode(F.array(*fences)).alias("f")).select("f.*")
    joined = long.join(F.broadcast(bounds), "column")
    return joined.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "RowNumber", "column", "value", "lower", "upper")


def outliers_mad(raw: DataFrame, columns: list[str] = OUTLIER_COLUMNS, threshold: float = 2.0) -> DataFrame:
    """Modified z-score 0.6745 (x - median) / MAD above ``threshold``; MAD 0 falls back to the population std."""
    med = quantiles_of(raw, columns, {"m": 0.5})
    present = [c for c in columns if med[c]["m"] is not None]
    if not present:
        return raw.select("RowNumber", F.lit("").alias("column"), F.lit(0.0).alias("value"),
                          F.lit(0.0).alias("score")).limit(0)
    dev = raw.select(*[F.abs(F.col(c).cast("double") - F.lit(med[c]["m"])).alias(c) for c in present])
    mad = quantiles_of(dev, present, {"d": 0.5})
    sds = raw.agg(*[F.stddev_pop(c).alias(c) for c in present]).first()
    scale = {}
    for c in present:
        d = mad[c]["d"]
        if d == 0:
            d = sds[c]
        if d:
            scale[c] = d
    if not scale:
        return raw.select("RowNumber", F.lit("").alias("column"), F.lit(0.0).alias("value"),
                          F.lit(0.0).alias("score")).limit(0)
    long = melt(raw, ["RowNumber"], list(scale))
    params = raw.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(med[c]["m"]).alias("m"), F.lit(float(scale[c])).alias("d"))
        for c in scale])).alias("p")).select("p.*")
    scored = long.join(F.broadcast(params), "column").select(
        "RowNumber", "column", "value", (F.lit(0.6745) * (F.col("value") - F.col("m")) / F.col("d")).alias("score"))
    return scored.where(F.abs("score") > F.lit(threshold))
