"""Alert rules evaluated continuously over the metric stream.

Samples are stored per series (metric, host) and micro-batch. A micro-batch
re-evaluates only the series it touched, over all their stored samples, and
rewrites those series' alert runs, so a late sample can split, join or extend
runs reported earlier and the final table equals the batch evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators.monitoring import evaluate_alert_rules
from retention.streaming.common import overwrite_partitions, run_until_caught_up, source_stream, stream_folder

RUN_SCHEMA = ("rule_name string, host string, severity string, start_ts timestamp, fire_ts timestamp, "
              "end_ts timestamp, samples bigint")


def _series_key(host):
    """Partition key of a series: a digest of (metric, host); a null host is its own series."""
    return F.sha2(F.concat_ws("|", F.col("metric_name"), F.coalesce(host, F.lit("<no host>"))), 256)


def alerts_batch(folder: str, rules: DataFrame):
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["id"]).withColumns(
            {"series": _series_key(F.get_json_object("tags", "$.host")), "epoch": F.lit(epoch).cast("bigint")}).cache()
        touched = rows.select("series").distinct()
        if rows.isEmpty():
            rows.unpersist()
            return
        overwrite_partitions(rows, f"{folder}/samples", ["series", "epoch"])
        stored = spark.read.parquet(f"{folder}/samples").join(touched, "series", "left_semi")
        runs = evaluate_alert_rules(stored.dropDuplicates(["id"]), rules)
        runs = runs.join(rules.select("rule_name", "metric_name"), "rule_name").withColumn(
            "series", _series_key(F.col("host"))).drop("metric_name")
        # A touched series with no firing run must still replace what it reported before.
        marker = touched.select("series", *[F.lit(None).cast(t.split()[1]).alias(t.split()[0])
                                            for t in RUN_SCHEMA.split(", ")], F.lit(True).alias("_empty"))
        overwrite_partitions(runs.withColumn("_empty", F.lit(False)).unionByName(marker), f"{folder}/runs",
                             ["series"])
        rows.unpersist()
    return handle


def alert_rules_stream(spark: SparkSession, source: str, rules: DataFrame, folder: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = folder or stream_folder(spark, "alert_rules", source)
    rules = rules.cache()
    stream = source_stream(spark, source, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(alerts_batch(folder, rules)), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/runs").where("NOT _empty").select(
        "rule_name", "host", "severity", "start_ts", "fire_ts", "end_ts", "samples")
