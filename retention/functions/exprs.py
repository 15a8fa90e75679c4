"""Column expressions used across operators. All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring rule cut-offs of the service: risk bands and the default decision threshold.
RISK_MEDIUM_FROM = 0.3
RISK_HIGH_FROM = 0.7
DEFAULT_THRESHOLD = 0.7
RISK_LEVELS = ["High", "Medium", "Low"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy_category(c: str | Column) -> Column:
    """Trim and put in initial capitals: ' fRANCE ' -> 'France'."""
    return F.initcap(F.trim(col(c)))


def risk_level(p: str | Column) -> Column:
    """Low below 0.3, Medium below 0.7, else High; null stays null."""
    p = col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < RISK_MEDIUM_FROM, F.lit("Low"))
        .when(p < RISK_HIGH_FROM, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def confidence(p: str | Column) -> Column:
    """Distance of the probability from a coin flip, scaled to [0, 1]."""
    return F.abs(col(p) - F.lit(0.5)) * F.lit(2.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null (not an error, not infinity) on a zero or null divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    return ratio(num, den) * F.lit(100.0)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def share_ratio(num: Column, den: Column) -> Column:
    """Ratio that is 0 when the denominator is 0 (metric convention for precision and recall)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def positive_mod(x: Column, m: int) -> Column:
    """Remainder in 0..m-1 even for negative x."""
    return F.pmod(x, F.lit(m))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
