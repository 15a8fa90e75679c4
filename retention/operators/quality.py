"""Validation and profiling of the raw customer export (repeated lines count each time)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.functions.exprs import count_if, pct
from retention.functions.ranks import melt, quantile_columns, top_k
from retention.sources.tables import CUSTOMER_SCHEMA

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _explode_rows(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def quality_report(raw: DataFrame) -> DataFrame:
    """Null share per column, columns over 10% null, mixed value types, fully repeated rows."""
    strings = set(string_columns(raw))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in raw.columns:
        aggs.append(count_if(F.col(c).isNull()).alias(f"nul_{c}"))
        if c in strings:
            num = F.expr(f"try_cast(trim(`{c}`) AS DOUBLE)")
            aggs += [count_if(F.col(c).isNotNull() & num.isNotNull()).alias(f"num_{c}"),
                     count_if(F.col(c).isNotNull() & num.isNull()).alias(f"txt_{c}")]
    wide = raw.agg(*aggs)
    # Fully repeated lines: rows minus distinct rows (a distributed distinct; only the count returns).
    wide = wide.withColumn("_distinct", F.lit(raw.distinct().count()))
    rows = []
    for c in raw.columns:
        nulls = F.col(f"nul_{c}")
        null_pct = F.coalesce(pct(nulls, F.col("_rows")), F.lit(0.0))
        mixed = (F.col(f"num_{c}") > 0) & (F.col(f"txt_{c}") > 0) if c in strings else F.lit(False)
        rows.append(F.struct(F.lit(c).alias("column"), nulls.alias("null_count"), null_pct.alias("null_pct"),
                             (null_pct > F.lit(10.0)).alias("high_null"), mixed.alias("mixed_types"),
                             (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"),
                             F.col("_rows").alias("row_count")))
    return _explode_rows(wide, rows)


def numeric_summary(raw: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column.

    Exact quartiles use the distributed rank search of ``retention.functions.ranks``;
    ``approximate=True`` uses ``percentile_approx`` (rank error about 1 / accuracy)."""
    cols = numeric_columns(raw)
    long = melt(raw, [], cols)
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    if approximate:
        q = long.groupBy("column").agg(
            F.percentile_approx("value", F.lit(list(probs.values())), F.lit(accuracy)).alias("_q")).select(
            "column", *[F.col("_q")[i].alias(n) for i, n in enumerate(probs)])
    else:
        q = quantile_columns(long, ["column"], "value", probs)
    return basic.join(q, "column", "left").select("column", "count", "mean", "std", "min", "p25", "median", "p75",
                                                  "max")


def categorical_summary(raw: DataFrame, columns: list[str] | None = None, first: int = 10) -> DataFrame:
    cols = columns or string_columns(raw)
    long = melt(raw, [], cols, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    basic = counts.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"), F.max("n").alias("mode_count"))
    mode = counts.join(F.broadcast(basic.select("column", F.col("mode_count").alias("n"))), ["column", "n"]).groupBy(
        "column").agg(F.min("value").alias("mode"))
    smallest = top_k(counts, ["column"], [F.col("value").asc()], first, salt_on=F.col("value")).groupBy(
        "column").agg(F.sort_array(F.collect_list("value")).alias("first_values"))
    listed = raw.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    found = listed.join(basic, "column", "left").join(mode, "column", "left").join(smallest, "column", "left")
    return found.na.fill(0, ["count", "distinct"]).select(
        "column", "count", "distinct", "mode", "mode_count", "first_values")


def _typed_long(raw: DataFrame) -> DataFrame:
    """(column, text, number) for every cell: text for display and exact comparison, number for ordering."""
    numeric = set(numeric_columns(raw))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("number"))
        for c in raw.columns
    ])
    return raw.select(F.explode(cells).alias("_c")).select("_c.*")


# Distinct-count sketches keep up to 2^14 hashes: exact below that many values, about 1% off above.
SKETCH_LOG_SIZE = 14


def column_info(raw: DataFrame, approximate: bool = False, examples: int = 3) -> DataFrame:
    types = raw.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in raw.schema.fields], "column string, data_type string")
    long = _typed_long(raw)
    nulls = raw.agg(F.count(F.lit(1)).alias("_rows"), *[count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    null_rows = _explode_rows(nulls, [F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count"),
                                               F.coalesce(pct(F.col(c), F.col("_rows")), F.lit(0.0)).alias("null_pct"))
                                      for c in raw.columns])
    present = long.where(F.col("text").isNotNull())
    if approximate:
        counts = present.groupBy("column").agg(F.theta_sketch_estimate(
            F.theta_sketch_agg("text", SKETCH_LOG_SIZE)).cast("bigint").alias("approx_distinct"))
        return types.join(null_rows, "column").join(counts, "column", "left").select(
            "column", "data_type", "null_count", "null_pct",
            F.coalesce(F.col("approx_distinct"), F.lit(0)).alias("approx_distinct"))
    values = present.groupBy("column", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    distinct = values.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))
    first = top_k(values, ["column"], [F.col("number").asc_nulls_last(), F.col("text").asc()], examples,
                  salt_on=F.col("text")).groupBy("column").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "text"))), lambda s: s["text"]).alias("examples"))
    return types.join(null_rows, "column").join(distinct, "column", "left").join(first, "column", "left").select(
        "column", "data_type", "null_count", "null_pct",
        F.coalesce(F.col("distinct_count"), F.lit(0)).alias("distinct_count"),
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"))


def missing_report(raw: DataFrame) -> DataFrame:
    anynull = F.lit(False)
    for c in raw.columns:
        anynull = anynull | F.col(c).isNull()
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), count_if(anynull).alias("_any"),
                   *[count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("missing_count"),
                     pct(F.col(c), F.col("_rows")).alias("missing_pct"),
                     F.col("_any").alias("rows_with_any_null")) for c in raw.columns]
    out = _explode_rows(wide, rows).where(F.col("missing_count") > 0)
    action = F.when(F.col("missing_pct") > 50, "drop").when(F.col("missing_pct") > 20, "investigate").otherwise(
        "impute")
    return out.select("column", "missing_count", "missing_pct", action.alias("action"), "rows_with_any_null")


def check_processed(df: DataFrame, label: str = "Exited", min_share: float = 0.1) -> DataFrame:
    """Gate a model-ready table: no nulls, no infinities, minority class share at least ``min_share``."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    nulls = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0).cast("bigint"))
    infs = sum((F.coalesce((F.abs(F.col(c)) == F.lit(float("inf"))).cast("bigint"), F.lit(0)) for c in floats),
               F.lit(0).cast("bigint"))
    cells = df.agg(F.sum(nulls).alias("null_cells"), F.sum(infs).alias("infinite_cells"))
    classes = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    share = classes.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(None).cast("double"))
        .when(F.count(F.lit(1)) == 1, F.lit(0.0))
        .otherwise(F.min("n") / F.sum("n")).alias("min_class_share")).first()["min_class_share"]
    out = cells.withColumn("min_class_share", F.lit(share).cast("double"))
    return out.select(
        F.coalesce(F.col("null_cells"), F.lit(0)).alias("null_cells"),
        F.coalesce(F.col("infinite_cells"), F.lit(0)).alias("infinite_cells"),
        "min_class_share",
        ((F.coalesce(F.col("null_cells"), F.lit(0)) == 0) & (F.coalesce(F.col("infinite_cells"), F.lit(0)) == 0)
         & F.coalesce(F.col("min_class_share") >= F.lit(min_share), F.lit(False))).alias("passed"))


# --- ingest checks ------------------------------------------------------------

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType, T.IntegerType, T.LongType)
INGEST_GEOGRAPHIES = ["France", "Germany", "Spain"]
INGEST_GENDERS = ["Male", "Female"]


def _compatible(expected: T.DataType, actual: T.DataType) -> bool:
    if isinstance(expected, T.LongType):
        return isinstance(actual, INTEGER_TYPES)
    if isinstance(expected, T.DoubleType):
        return isinstance(actual, FLOAT_TYPES)
    return isinstance(actual, T.StringType)


def schema_issues(raw: DataFrame) -> list[str]:
    """Declared columns that are absent or have an incompatible type."""
    actual = {f.name: f.dataType for f in raw.schema.fields}
    return [f.name for f in CUSTOMER_SCHEMA.fields
            if f.name not in actual or not _compatible(f.dataType, actual[f.name])]


def ingest_checks(raw: DataFrame) -> DataFrame:
    """The ten load checks, always all ten rows: check, severity, failed_rows, passed."""
    missing = len(schema_issues(raw))
    have = set(raw.columns)

    def c(name: str) -> Column:
        return F.col(name) if name in have else F.lit(None)

    wide = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(c("CustomerId")).alias("ids"),
        count_if(c("CustomerId").isNull()).alias("null_ids"),
        count_if((c("CreditScore") < 300) | (c("CreditScore") > 900)).alias("credit_score_range"),
        count_if((c("Age") < 18) | (c("Age") > 100)).alias("age_range"),
        count_if(c("Geography").isNotNull() & ~c("Geography").isin(*INGEST_GEOGRAPHIES)).alias("unknown_geography"),
        count_if(c("Gender").isNotNull() & ~c("Gender").isin(*INGEST_GENDERS)).alias("unknown_gender"),
        count_if(c("Balance") < 0).alias("negative_balance"),
        F.avg(c("Exited").cast("double")).alias("churn"),
    )
    dup = F.col("rows") - F.col("ids") - F.when(F.col("null_ids") > 0, 1).otherwise(0)
    checks = [
        ("missing_columns", "error", F.lit(missing).cast("bigint")),
        ("duplicate_customer_id", "error", dup),
        ("empty_table", "error", F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint")),
        ("credit_score_range", "error", F.col("credit_score_range")),
        ("age_range", "error", F.col("age_range")),
        ("unknown_geography", "error", F.col("unknown_geography")),
        ("unknown_gender", "error", F.col("unknown_gender")),
        ("too_many_rows", "warning", F.when(F.col("rows") > 50000, 1).otherwise(0).cast("bigint")),
        ("negative_balance", "warning", F.col("negative_balance")),
        ("churn_rate", "warning",
         F.when((F.col("churn") < 0.05) | (F.col("churn") > 0.5), 1).otherwise(0).cast("bigint")),
    ]
    rows = [F.struct(F.lit(n).alias("check"), F.lit(s).alias("severity"), v.cast("bigint").alias("failed_rows"))
            for n, s, v in checks]
    return _explode_rows(wide, rows).withColumn("passed", F.col("failed_rows") == 0)


def null_counts(raw: DataFrame) -> DataFrame:
    wide = raw.agg(*[count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    return _explode_rows(wide, [F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in raw.columns])
