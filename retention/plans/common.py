"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """Jobs work on UTC calendar dates and hours; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
