"""The customer export and its one-row-per-customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.exprs import tidy_category
from retention.sources.tables import read_table

NUMERIC_COLUMNS = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]
FEATURE_COLUMNS = [
    "CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary",
]


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    """The export exactly as written: repeated lines and dirty values included."""
    return read_table(spark, root, "bank_customers")


def latest_per_customer(df: DataFrame, key: str = "CustomerId", order: str = "RowNumber") -> DataFrame:
    """One row per non-null ``key``: the line with the highest ``order``.

    ``max_by`` is combined map-side, so a customer exported many times never
    gathers its lines into one task, unlike a ``row_number`` window. Each column
    has its own ``max_by``, so a job's scan reads only the columns it uses; all
    of them see the same rows in the same order and so pick the same line.
    """
    latest = [F.max_by(F.col(c), F.col(order)).alias(c) for c in df.columns if c != key]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*latest).select(*df.columns)


def customers(spark: SparkSession, root: str, tidy: bool = False, labelled: bool = False,
              columns: list[str] | None = None) -> DataFrame:
    """One row per customer; optionally tidied categories, only labelled rows, and only ``columns``
    (the key and order columns are always read), which keeps the scan to those columns."""
    raw = raw_customers(spark, root)
    if columns is not None:
        keep = ["RowNumber", "CustomerId", *[c for c in columns if c not in ("RowNumber", "CustomerId")]]
        if labelled and "Exited" not in keep:
            keep.append("Exited")
        raw = raw.select(*keep)
    df = latest_per_customer(raw)
    if labelled:
        df = df.where(F.col("Exited").isNotNull())
    if tidy:
        df = df.withColumns({"Geography": tidy_category("Geography"), "Gender": tidy_category("Gender")})
    return df
