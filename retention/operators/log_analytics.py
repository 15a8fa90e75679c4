"""Daily rollups, trends and look-back statistics of the prediction log.

Look-backs filter on ``ts`` ranges (pushed to the Parquet scan) with an explicit
``as_of`` date instead of the wall clock. Dates are UTC calendar dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.exprs import count_if, ratio


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def within_dates(predictions: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Distinct rows (one per id) whose UTC date of ts lies in [first, last] (no lower bound when
    ``first`` is None), selected by a ts range that reaches the Parquet scan."""
    stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    cond = F.col("ts") < F.lit(stop)
    if first is not None:
        start = dt.datetime.combine(first, dt.time(0), tzinfo=dt.timezone.utc)
        cond = (F.col("ts") >= F.lit(start)) & cond
    # Retried inserts are identical copies (same ts), so filtering first and de-duplicating after
    # is exact, and the range reaches the scan instead of sitting above the de-duplication.
    return predictions.where(cond).dropDuplicates(["id"])


def _level(level: str) -> Column:
    return F.lower(F.trim(F.col("risk_level"))) == F.lit(level)


def daily_rollup(predictions: DataFrame) -> DataFrame:
    """One row per UTC date of ts: counts, churners, mean probability and confidence, risk counts."""
    return predictions.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("total_predictions"),
        count_if(F.col("churn_prediction")).alias("total_churners"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.avg("confidence").alias("avg_confidence"),
        count_if(_level("high")).alias("high_risk_count"),
        count_if(_level("medium")).alias("medium_risk_count"),
        count_if(_level("low")).alias("low_risk_count"),
    )


def upsert_rollup(rollup: DataFrame, target: str) -> None:
    """Replace the stored dates present in ``rollup`` and keep every other stored date.

    The store is partitioned by date and written with dynamic partition
    overwrite, so only the touched date folders are rewritten."""
    (
        rollup.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )


def read_rollup(spark, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        "date", "total_predictions", "total_churners", "avg_churn_probability", "avg_confidence",
        "high_risk_count", "medium_risk_count", "low_risk_count")


def day_metrics(predictions: DataFrame, day: str | dt.date = "2026-03-15") -> DataFrame:
    d = _date(day)
    rows = within_dates(predictions, d, d)
    n = F.count(F.lit(1))
    summary = rows.agg(
        n.alias("predictions"),
        count_if(F.col("churn_prediction")).alias("churners"),
        F.avg("churn_probability").alias("avg_probability"),
        F.avg("confidence").alias("avg_confidence"),
    )
    return summary.select(
        F.lit(d).alias("day"), "predictions", "churners",
        F.coalesce(F.col("avg_probability"), F.lit(0.0)).alias("avg_probability"),
        F.coalesce(F.col("avg_confidence"), F.lit(0.0)).alias("avg_confidence"),
        F.coalesce(ratio(F.col("churners"), F.col("predictions")), F.lit(0.0)).alias("churn_rate"),
    )


def prediction_trends(predictions: DataFrame, as_of: str | dt.date = "2026-03-31", days: int = 7) -> DataFrame:
    end = _date(as_of)
    rows = within_dates(predictions, end - dt.timedelta(days=days), end)
    return rows.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("predictions"),
        count_if(F.col("churn_prediction")).alias("churners"),
        F.avg("churn_probability").alias("avg_probability"),
    ).withColumn("churn_rate", ratio(F.col("churners"), F.col("predictions")))


def period_stats(predictions: DataFrame, as_of: str | dt.date = "2026-03-31", days: int = 30) -> DataFrame:
    end = _date(as_of)
    rows = within_dates(predictions, end - dt.timedelta(days=days), end)
    summary = rows.agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("churn_probability").alias("avg_probability"),
        count_if(F.col("churn_prediction")).alias("churners"),
        F.avg("confidence").alias("avg_confidence"),
    )
    return summary.select(
        "predictions",
        F.coalesce(F.col("avg_probability"), F.lit(0.0)).alias("avg_probability"),
        "churners",
        F.coalesce(F.col("avg_confidence"), F.lit(0.0)).alias("avg_confidence"),
    )


def risk_distribution(predictions: DataFrame, as_of: str | dt.date = "2026-03-31", days: int = 30) -> DataFrame:
    end = _date(as_of)
    rows = within_dates(predictions, end - dt.timedelta(days=days), end)
    levels = ["High", "Medium", "Low"]
    counts = rows.agg(*[count_if(_level(x.lower())).alias(x) for x in levels])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("risk_level"), F.col(x).alias("predictions")) for x in levels
    ])).alias("r")).select("r.*")


def week_over_week(predictions: DataFrame, as_of: str | dt.date = "2026-03-31") -> DataFrame:
    """Mean daily churn rate of the last 7 dates with data against the 7 before."""
    end = _date(as_of)
    daily = within_dates(predictions, None, end).groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("predictions"),
        count_if(F.col("churn_prediction")).alias("churners"),
        F.sum("confidence").alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
    )
    # One row per date: a window over it is bounded by the calendar, not by the data volume.
    ranked = daily.withColumn("_n", F.row_number().over(Window.orderBy(F.col("date").desc())))
    rate = ratio(F.col("churners"), F.col("predictions"))
    cur, prev = F.col("_n") <= 7, (F.col("_n") > 7) & (F.col("_n") <= 14)
    summary = ranked.agg(
        F.avg(F.when(cur, rate)).alias("current_rate"),
        F.avg(F.when(prev, rate)).alias("previous_rate"),
        F.sum(F.when(cur, F.col("predictions"))).alias("current_predictions"),
        F.sum(F.when(cur, F.col("churners"))).alias("current_churners"),
        ratio(F.sum(F.when(cur, F.col("conf_sum"))), F.sum(F.when(cur, F.col("conf_n")))).alias(
            "current_confidence"),
    )
    change = F.when(
        F.col("previous_rate").isNull() | (F.col("previous_rate") == 0), F.lit(0.0)
    ).otherwise((F.col("current_rate") - F.col("previous_rate")) / F.col("previous_rate") * F.lit(100.0))
    return summary.select(
        "current_rate", "previous_rate", change.alias("pct_change"),
        F.coalesce(F.col("current_predictions"), F.lit(0)).cast("bigint").alias("current_predictions"),
        F.coalesce(F.col("current_churners"), F.lit(0)).cast("bigint").alias("current_churners"),
        "current_confidence",
    )
