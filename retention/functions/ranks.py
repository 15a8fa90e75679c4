"""Distributed order statistics: prefix sums and exact quantiles without a global sort.

A running total over a whole table is the usual way to get ranks, curves and
quantiles, but a window with no partition key puts every row in one task.
Instead rows are cut into ranges of the order key by approximate quantiles
(a small, bounded set of boundaries per group); each range is totalled,
the range totals are turned into offsets over a table of at most
``groups x buckets`` rows, and the running total inside each range is a window
partitioned by (group, range). Every step is parallel and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.session import durable

DEFAULT_BUCKETS = 64
#: Accuracy of the approximate quantiles around an exact one, and how far (as a share of the rows) they lie from it.
QUANTILE_ACCURACY = 1000
QUANTILE_MARGIN = 0.003


def _bucket(df: DataFrame, groups: list[str], key: str, buckets: int) -> DataFrame:
    """Number each row by the range of ``key`` it falls in, per group.

    Boundaries are ``buckets - 1`` approximate quantiles per group, a table of
    ``groups x buckets`` values; groups are low-cardinality labels (a column
    name, a model version, a protected attribute), so it is broadcast.
    """
    probs = F.lit([i / buckets for i in range(1, buckets)])
    bounds_col = F.percentile_approx(F.col(key), probs, F.lit(10000)).alias("_bounds")
    if groups:
        numbered = df.join(F.broadcast(df.groupBy(*groups).agg(bounds_col)), on=groups, how="inner")
    else:
        row = df.agg(bounds_col).first()
        bounds = [b for b in (row["_bounds"] or []) if b is not None]
        numbered = df.withColumn("_bounds", F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>"))
    # Range number = how many boundaries lie strictly below the key.
    return numbered.withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(key)))
    ).drop("_bounds")


def cumulative(
    df: DataFrame,
    groups: list[str],
    key: str,
    sums: list[str],
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    ranges: Column | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (running total up to and including the row's key, ties included)
    and ``total_<c>`` (group total) for each column in ``sums``.

    Rows are ordered by the numeric ``key`` within each group, ascending or
    descending. Works for any number of rows per key value. ``ranges`` numbers even ranges of an ascending key whose spread is
    known, such as a hash; otherwise the ranges are cut at approximate quantiles.
    """
    order = "_order"
    base = df.withColumn(order, (-F.col(key) if descending else F.col(key)).cast("double"))
    numbered = _bucket(base, groups, order, buckets) if ranges is None else base.withColumn("_bucket", ranges)
    totals = numbered.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"total_{c}") for c in sums],
    )
    inside = (
        Window.partitionBy(*groups, "_bucket")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = numbered.join(F.broadcast(offsets), on=[*groups, "_bucket"], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}") for c in sums],
        *[F.col(f"total_{c}") for c in sums],
    )


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float], shared: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly at ``q * (n - 1)``.

    ``shared`` names an array column with further groups that a row counts in all at once, such as the training parts of
    cross-validation. The result has a row for each of them. They should be alike, as they share the ranges below.

    Returns ``groups..., q, quantile, n``. Approximate quantiles on both sides of each wanted one cut the values into ranges.
    The rows of every range are counted, which tells the ranges that hold a wanted place. Only their rows are then counted by
    distinct value and put in order: a small share of the table, as no other row is shuffled. However rough the
    approximation, the result is exact.
    """
    number = F.col(value).cast("double")
    own = [shared] if shared else []
    known = df.where(F.col(value).isNotNull()).select(*groups, *own, value)
    # Even steps besides keep every range small, also where a shared group's quantile lies outside the margin.
    sides = sorted({min(max(float(q) + side, 0.0), 1.0) for q in probs for side in (-QUANTILE_MARGIN, QUANTILE_MARGIN)}
                   | {step / 16 for step in range(1, 16)})
    edges = known.groupBy(*groups).agg(F.percentile_approx(number, F.lit(sides), F.lit(QUANTILE_ACCURACY)).alias("_edges"))
    cut = known.join(F.broadcast(edges), groups) if groups else known.crossJoin(F.broadcast(edges))
    # Range number = how many edges lie strictly below the value. A comparison spelled out for each edge makes code too long to be compiled.
    below = F.size(F.filter("_edges", lambda edge: edge < number))
    numbered = cut.select(*groups, *own, value, below.alias("_range"))
    each = [*groups, *own]

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        counts = rows.groupBy(*each, *by).agg(F.count(F.lit(1)).alias("_c"))
        if not shared:
            return counts
        return counts.withColumn(shared, F.explode(shared)).groupBy(*each, *by).agg(F.sum("_c").alias("_c"))

    earlier = Window.partitionBy(*each).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted(numbered, "_range").select(
        *each, "_range", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_start"), F.col("_c"),
        F.sum("_c").over(Window.partitionBy(*each)).alias("n"))
    wanted = F.array(*[F.lit(float(q)) for q in probs])

    def held(q: Column) -> Column:
        place, end = q * (F.col("n") - F.lit(1)).cast("double"), F.col("_start") + F.col("_c")
        return ((F.col("_start") <= F.floor(place)) & (F.floor(place) < end)) | ((F.col("_start") <= F.ceil(place)) & (F.ceil(place) < end))

    ranges = sizes.where(F.exists(wanted, held)).select(*each, "_range", F.col("_start").alias("_first"), "n")
    near = numbered.join(F.broadcast(ranges.select(*groups, "_range").distinct()), [*groups, "_range"], "left_semi")
    counts = counted(near, "_range", value).join(F.broadcast(ranges), [*each, "_range"])
    inside = Window.partitionBy(*each, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_end", F.col("_first") + F.sum("_c").over(inside)).withColumn("_start", F.col("_end") - F.col("_c"))
    hits = placed.select(*each, F.col(value).cast("double").alias("_v"), "n", F.explode(F.filter(wanted, held)).alias("q"), "_start", "_end")
    pos = F.col("q") * (F.col("n") - F.lit(1)).cast("double")
    lo, hi = F.floor(pos), F.ceil(pos)
    found = hits.groupBy(*each, "q").agg(
        F.first("n").alias("n"),
        F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col("_v"))).alias("_lo"),
        F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col("_v"))).alias("_hi"),
    )
    quantile = F.when((lo == hi) | (F.col("_lo") == F.col("_hi")), F.col("_lo")).otherwise(
        (hi.cast("double") - pos) * F.col("_lo") + (pos - lo.cast("double")) * F.col("_hi")
    )
    return found.select(*each, "q", quantile.alias("quantile"), "n")


def quantile_columns(df: DataFrame, groups: list[str], value: str, probs: dict[str, float], shared: str | None = None) -> DataFrame:
    """Exact quantiles (interpolated at q * (n - 1)) as one row per group with a named column per probability."""
    long = exact_quantiles(df, groups, value, sorted(set(probs.values())), shared)
    groups = [*groups, shared] if shared else groups
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("quantile"))).alias(name) for name, q in probs.items()]
    return long.groupBy(*groups).agg(*aggs) if groups else long.agg(*aggs)


def melt(df: DataFrame, ids: list[str], columns: list[str], name: str = "column", value: str = "value",
         cast: str = "double") -> DataFrame:
    """Long form ``ids..., name, value`` of the listed columns (values cast to one type)."""
    return df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(
        ids, columns, name, value
    )


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, salts: int = 16,
          salt_on: Column | None = None) -> DataFrame:
    """The first ``k`` rows per group by ``order`` (exact), adding ``rank`` 1..k.

    A group may hold a third of the table, so rows are first ranked within
    (group, salt) sub-groups; the true top k of a group is contained in the
    union of its sub-groups' top k, at most ``salts x k`` rows, which are ranked
    again per group.
    """
    salt = F.pmod(F.xxhash64(salt_on if salt_on is not None else F.monotonically_increasing_id()), F.lit(salts))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).drop("_salt", "_r")


def places(df: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Number the rows 1, 2, ... in the order of ``order``, however many of them tie on its first columns.

    The sorted rows are stored, so that every partition keeps its rows; the ids that Spark then gives count up within a
    partition, and the partitions' sizes say where each starts."""
    within = 1 << 33
    kept = durable(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.floor(F.col("_id") / within)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = kept.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, F.col("_start") + F.col("_id") % within + 1).select(*df.columns, name)
