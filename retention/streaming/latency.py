"""Streaming approximate p95 latency of prediction requests per five-minute window.

Requests are stored by day as they arrive. A micro-batch counts again only the
windows it touched, over all their stored requests, so a request counts in its
window however late it comes, and a repeated line counts once. Stored requests
and window results are keyed by micro-batch, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators.monitoring import PREDICT_ENDPOINTS, grade_latency
from retention.sources.tables import read_or_empty
from retention.streaming.common import overwrite_partitions, run_until_caught_up, source_stream, stream_folder

REQUEST_SCHEMA = ("request_id string, endpoint string, duration_ms double, window_start timestamp, day date, "
                  "epoch bigint")
RESULT_SCHEMA = "window_start timestamp, endpoint string, requests bigint, p95_ms double, level string, epoch bigint"
WINDOW = ["day", "window_start", "endpoint"]


def latency_batch(folder: str, accuracy: int):
    def handle(batch: DataFrame, epoch: int) -> None:
        start = F.window("ts", "5 minutes")["start"]
        rows = batch.select("request_id", "endpoint", "duration_ms", start.alias("window_start")).withColumns(
            {"day": F.to_date("window_start"), "epoch": F.lit(epoch).cast("bigint")})
        overwrite_partitions(rows, f"{folder}/requests", ["day", "epoch"])
        stored = batch.sparkSession.read.schema(REQUEST_SCHEMA).parquet(f"{folder}/requests")
        touched = stored.where(F.col("epoch") == epoch).select(*WINDOW).distinct()
        unique = stored.join(touched, WINDOW, "left_semi").dropDuplicates(["request_id"])
        windows = unique.groupBy("window_start", "endpoint").agg(
            F.count(F.lit(1)).alias("requests"),
            F.percentile_approx("duration_ms", F.lit(0.95), F.lit(accuracy)).alias("p95_ms"))
        windows.withColumn("level", grade_latency(F.col("p95_ms"))).write.mode("overwrite").parquet(
            f"{folder}/updates/epoch={epoch}")
    return handle


def latency_quantile_stream(spark: SparkSession, source: str, folder: str | None = None,
                            max_files: int | None = None, accuracy: int = 10000) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = folder or stream_folder(spark, "latency_p95", source)
    stream = source_stream(spark, source, max_files).where(F.col("endpoint").isin(*PREDICT_ENDPOINTS))
    run_until_caught_up(stream.writeStream.foreachBatch(latency_batch(folder, accuracy)), f"{folder}/checkpoint")
    updates = read_or_empty(spark, f"{folder}/updates", RESULT_SCHEMA)
    # The latest update of each window wins: the last micro-batch that touched it.
    latest = updates.groupBy("window_start", "endpoint").agg(
        F.max(F.struct("epoch", "requests", "p95_ms", "level")).alias("u"))
    return latest.select("window_start", "endpoint", "u.requests", "u.p95_ms", "u.level")
