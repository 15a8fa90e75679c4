"""The scoring service's logs. Retried inserts repeat a row under the same id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.sources.tables import read_table


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Count a retried insert once: copies share ``key`` and are identical."""
    return df.dropDuplicates([key])


def predictions(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, root, "prediction_log")
    return distinct_rows(df, "id") if distinct else df


def requests(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, root, "request_log")
    return distinct_rows(df, "request_id") if distinct else df


def metrics(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, root, "metric_log")
    return distinct_rows(df, "id") if distinct else df


def batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_log")


def alert_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_events")


def alert_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_rules")


def upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_lines")
