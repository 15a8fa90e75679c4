"""Reading the raw tables: one Parquet dataset per table below a root folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The declared layout of the raw customer export (14 columns).
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("RowNumber", T.LongType()),
        T.StructField("CustomerId", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("CreditScore", T.LongType()),
        T.StructField("Geography", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Age", T.LongType()),
        T.StructField("Tenure", T.LongType()),
        T.StructField("Balance", T.DoubleType()),
        T.StructField("NumOfProducts", T.LongType()),
        T.StructField("HasCrCard", T.LongType()),
        T.StructField("IsActiveMember", T.LongType()),
        T.StructField("EstimatedSalary", T.DoubleType()),
        T.StructField("Exited", T.LongType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table. Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
