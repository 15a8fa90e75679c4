"""Sharding by jump consistent hashing: stable keys, no ring table, and few moves when shards are appended.

Everything here is a column expression or a join of small counts; rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Jumps that any key needs at most. Even for two billion shards a key makes 22 on average, and more than 128 with a chance
#: below 1e-50, so no 64-bit key gets there.
MOST_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key of any type. A null key has a shard too.

    Think of shards being appended one by one. A key in shard ``b`` stays there until shard ``(b + 1) / r`` appears, rounded
    down, and then jumps to that; ``r``, between 0 and 1, is drawn by hash from the key and ``b``. The last jump below
    ``shards`` decides. So a new shard takes its equal part of all keys, and no key moves between the older ones.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / float(1 << 53)
        far = F.least(F.floor((state["next"] + 1) / drawn), F.lit(shards).cast("long"))
        moved = F.struct(state["next"].alias("shard"), far.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    jumps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(jumps, start, jump, lambda state: state["shard"].cast("int"))


def number_rows(rows: DataFrame, group: str, order: list[str], slot: str = "slot", chunk_rows: int = 10_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order that the columns ``order`` fix by hash.

    A group may hold most of the table. So its rows are dealt into chunks of about ``chunk_rows``, each chunk numbers its
    own, and the chunks before it say where it starts. Rows that are equal in all ``order`` columns share a chunk.
    """
    chunks = rows.count() // chunk_rows + 1
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_chunk").alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order)) - 1
    numbered = dealt.withColumn("_own", own).join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_part")))
    return numbered.select(*[F.col(name) for name in rows.columns if name != slot], (F.col("_start") + F.col("_own")).alias(slot))


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard``, which the id and the number of shards decide, and ``grown_shard``, the shard once there is one more.
    Columns of these names are replaced, the others stay. Rows with the same id share a shard, and so do all without one."""
    return docs.withColumns({"shard": jump_hash(F.col(id_column), shards), "grown_shard": jump_hash(F.col(id_column), shards + 1)})


def write_shards(docs: DataFrame, path: str, shards: int, id_column: str = "doc_id", file_rows: int = 1_000_000) -> None:
    """Write the rows as Parquet with a folder ``shard=N`` for each shard, in files of about ``file_rows`` rows."""
    files = docs.count() // (shards * file_rows) + 1
    sharded = docs.withColumn("shard", jump_hash(F.col(id_column), shards))
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(files))
    dealt = sharded.withColumn("_file", spread).repartition("shard", "_file").drop("_file")
    dealt.write.partitionBy("shard").parquet(path)
