"""Small cleaning and selection operators used around the fitted preparation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTIFIERS = ["CustomerId", "Surname", "RowNumber"]


def drop_identifiers(df: DataFrame, keep_key: str | None = None) -> DataFrame:
    """Drop personal identifiers when present; optionally keep one as the row key."""
    return df.drop(*[c for c in IDENTIFIERS if c in df.columns and c != keep_key])


def fit_label_encoding(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values: value i of the list encodes as i."""
    return [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]


def label_encode(column: str, vocabulary: list[str]) -> Column:
    """Code of each value in the fitted sorted vocabulary; unseen values and nulls become 0."""
    code = F.lit(0)
    for i, value in reversed(list(enumerate(vocabulary))):
        code = F.when(F.col(column) == F.lit(value), F.lit(i)).otherwise(code)
    return code


def select_top(df: DataFrame, ranking: DataFrame, n: int, keep: list[str] = ("CustomerId", "Exited")) -> DataFrame:
    """Keep the ``n`` best-ranked features of ``ranking`` (feature, rank) plus ids and label."""
    chosen = [r["feature"] for r in ranking.where(F.col("rank") <= n).orderBy("rank").select("feature").collect()]
    return df.select(*[c for c in keep if c in df.columns], *[c for c in chosen if c in df.columns])


def page(df: DataFrame, column: str, ascending: bool = True, number: int = 1, size: int = 25,
         key: str = "CustomerId") -> DataFrame:
    """One page of a stable sort on any column (ties by ``key``); page 1 by descending probability is the
    top-k at-risk list."""
    order = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    return df.orderBy(order, F.col(key).asc()).offset((number - 1) * size).limit(size)
