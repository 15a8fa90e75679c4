"""Daily prediction rollup kept current from the prediction log stream.

Each micro-batch stores its rows (one per id) by date and micro-batch, then
recomputes only the dates it touched from every stored row of those dates and
rewrites those dates in the rollup. A late row, however late, lands in its own
date; a copy of an id seen in an earlier micro-batch is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators.log_analytics import daily_rollup, read_rollup
from retention.streaming.common import overwrite_partitions, run_until_caught_up, source_stream, stream_folder


def rollup_batch(folder: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["id"]).withColumns(
            {"date": F.to_date("ts"), "epoch": F.lit(epoch).cast("bigint")}).cache()
        dates = [r["date"] for r in rows.select("date").distinct().collect()]
        if not dates:
            rows.unpersist()
            return
        overwrite_partitions(rows, f"{folder}/rows", ["date", "epoch"])
        stored = spark.read.parquet(f"{folder}/rows").where(F.col("date").isin(dates)).drop("date", "epoch")
        overwrite_partitions(daily_rollup(stored.dropDuplicates(["id"])), f"{folder}/rollup", ["date"])
        rows.unpersist()
    return handle


def rollup_stream(spark: SparkSession, source: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = folder or stream_folder(spark, "rollup", source)
    stream = source_stream(spark, source, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(rollup_batch(folder)), f"{folder}/checkpoint")
    return read_rollup(spark, f"{folder}/rollup")
