"""Mixing of sources to target weights: repetition rates per source and a seeded draw for the fractional copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retention.llm.words import WORD_PATTERN


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source, from a table of ``source`` and ``source_size``.

    Sources in code point order (null last) have the weights in turn. They divide ``share`` times all words by weight,
    and a source that reaches ``most_repeats`` times its size leaves its excess to the others. This fills all sources to
    one level of words per unit of weight; the level is the largest that any set of full sources asks for.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ranked) - 1) % len(weights)
    by_room = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("_room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * share
    return (
        sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("_room", F.col("source_size") * float(most_repeats))
        .withColumn("_level", (wanted - full) / open_weight)
        .withColumn("target", F.least("_room", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seeds: int = 32,
) -> DataFrame:
    """Decide how often the mix takes every document.

    Adds ``size`` (words; 0 for a null text), ``source_size``, ``target`` (of the source) and ``copies``; columns of these
    names are replaced. A source repeats its documents ``target / source_size`` times: each document as often as the
    whole part says, and once more with the fraction as its chance. That draw compares a hash of id and seed with the
    fraction, so reruns agree, and rows with one id are drawn alike. Of ``seeds`` seeds, each source uses the one whose
    words come nearest its target, which evens out what a few long documents would do.
    """
    slim = docs.select(
        F.col(source_column).alias("source"), F.col(id_column).alias("id"), word_count(F.col(text_column)).alias("size")
    )
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    targets = targets.withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target", "_rate")

    def drawn(seed: Column) -> Column:
        chance = F.pmod(F.xxhash64("id", seed), F.lit(1 << 40)) / float(1 << 40)
        return (F.floor("_rate") + (chance < F.col("_rate") - F.floor("_rate")).cast("long")).cast("long")

    tried = slim.join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source")
    misses = tried.agg(
        *[
            F.struct(F.abs(F.sum(F.col("size") * drawn(F.lit(seed))) - F.first("target")).alias("miss"), F.lit(seed).alias("seed")).alias(f"s{seed}")
            for seed in range(seeds)
        ]
    )
    best = misses.select(F.col("_source").alias("_name"), F.array_min(F.array(*[f"s{k}" for k in range(seeds)]))["seed"].alias("_seed"))
    chosen = rates.join(best, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")

    kept = [name for name in docs.columns if name not in ("size", "source_size", "target", "copies")]
    sized = docs.select(F.struct(*kept).alias("_row"), F.col(source_column).alias("_from"), F.col(id_column).alias("id"), word_count(F.col(text_column)).alias("size"))
    return sized.join(chosen, F.col("_from").eqNullSafe(F.col("_source"))).select(
        "_row.*", "size", "source_size", "target", drawn(F.col("_seed")).alias("copies")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")
