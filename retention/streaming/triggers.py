"""A retention contact each time a customer becomes high risk, raised as soon as the prediction log shows it.

The log arrives in insert order. What is known of a customer (time of the latest counted score, the ids that share it, whether the
customer is high risk, triggers so far) is stored per micro-batch for the customers it touched, and for all customers every
``SNAPSHOT`` batches. So a batch reads few stored files however long the stream has run. State and triggers are written to
a folder of their own per micro-batch; one that is repeated after a stop overwrites its own and raises the same triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.functions.exprs import RISK_HIGH_FROM
from retention.operators.histories import high_risk_entries
from retention.sources.tables import read_or_empty
from retention.streaming.common import run_until_caught_up, source_stream, stream_folder

SNAPSHOT = 20
STATE_SCHEMA = "customer_id long, last_ts timestamp, last_ids array<long>, was_high boolean, raised long, epoch long"
TRIGGER_SCHEMA = "id long, customer_id long, ts timestamp, created_at timestamp, churn_probability double, trigger long"


def known_customers(spark: SparkSession, folder: str, epoch: int) -> DataFrame:
    """The state of every customer before micro-batch ``epoch``: the last snapshot and the changes since."""
    newest = epoch - 1
    kept = read_or_empty(spark, f"{folder}/state", STATE_SCHEMA).where(F.col("epoch").between(newest - newest % SNAPSHOT, newest))
    state = F.max_by(F.struct("last_ts", "last_ids", "was_high", "raised"), "epoch").alias("state")
    return kept.groupBy("customer_id").agg(state).select("customer_id", "state.*")


def rows_that_count(rows: DataFrame, known: DataFrame) -> DataFrame:
    """New rows whose ``ts`` isn't before that of a row inserted earlier. A copy of a counted row either is older than the
    latest one or is among the ids that share its time."""
    fresh = rows.dropDuplicates(["id"]).join(known, "customer_id", "left").where(
        F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts")) | ((F.col("ts") == F.col("last_ts")) & ~F.array_contains("last_ids", F.col("id"))))
    fresh = fresh.withColumns({"day": F.to_date("created_at"), "high": F.col("churn_probability") >= RISK_HIGH_FROM})
    earlier = lambda *keys: Window.partitionBy("customer_id", *keys).rowsBetween(Window.unboundedPreceding, -1)
    days = fresh.groupBy("customer_id", "day").agg(F.max("ts").alias("_top")).select(
        "customer_id", "day", F.max("_top").over(earlier().orderBy("day")).alias("_before"))
    seen = F.greatest(F.max("ts").over(earlier("day").orderBy("created_at", "id")), F.col("_before"))
    return fresh.join(days, ["customer_id", "day"]).withColumn("_seen", seen).where(
        F.col("_seen").isNull() | (F.col("ts") >= F.col("_seen"))).drop("_seen", "_before")


def next_state(counted: DataFrame, triggers: DataFrame) -> DataFrame:
    """The state after a micro-batch of every customer with rows that count."""
    newest = counted.groupBy("customer_id", "ts").agg(
        F.collect_list("id").alias("ids"), F.max(F.struct("created_at", "id", "high")).alias("last"),
        F.first("last_ts").alias("last_ts"), F.first("last_ids").alias("last_ids"), F.first("raised").alias("raised"))
    latest = newest.groupBy("customer_id").agg(
        F.max(F.struct("ts", "ids", "last_ts", "last_ids", "raised")).alias("top"), F.max("last").alias("last"))
    ids = F.when(F.col("top.ts") == F.col("top.last_ts"), F.concat("top.ids", "top.last_ids")).otherwise(F.col("top.ids"))
    numbers = triggers.groupBy("customer_id").agg(F.max("trigger").alias("_newest"))
    return latest.join(numbers, "customer_id", "left").select(
        "customer_id", F.col("top.ts").alias("last_ts"), ids.alias("last_ids"), F.col("last.high").alias("was_high"),
        F.coalesce("_newest", "top.raised", F.lit(0)).cast("long").alias("raised"))


def triggers_batch(folder: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = known_customers(spark, folder, epoch)
        counted = rows_that_count(batch, known).persist()
        target = f"{folder}/triggers/epoch={epoch}"
        high_risk_entries(counted).write.mode("overwrite").parquet(target)
        state = next_state(counted, spark.read.schema(TRIGGER_SCHEMA).parquet(target))
        if epoch % SNAPSHOT == 0:
            state = state.unionByName(known.join(state, "customer_id", "left_anti"))
        state.write.mode("overwrite").parquet(f"{folder}/state/epoch={epoch}")
        counted.unpersist()
    return handle


def retention_triggers_stream(spark: SparkSession, source: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """``id, customer_id, ts, created_at, churn_probability, trigger`` for each row that makes a customer high risk. Rows without
    a customer or a probability are left out, and one whose ``ts`` is before that of a row inserted earlier changes nothing."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = folder or stream_folder(spark, "retention_triggers", source)
    stream = source_stream(spark, source, max_files).select("id", "customer_id", "ts", "created_at", "churn_probability")
    stream = stream.where("customer_id is not null and churn_probability is not null")
    run_until_caught_up(stream.writeStream.foreachBatch(triggers_batch(folder)), f"{folder}/checkpoint")
    return read_or_empty(spark, f"{folder}/triggers", TRIGGER_SCHEMA).select("id", "customer_id", "ts", "created_at", "churn_probability", "trigger")
