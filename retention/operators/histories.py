"""Prediction histories per customer, and scored batches laid out in pages. One customer or batch may hold a large part of the
log, so each is first worked on in pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.exprs import risk_level


def risk_history(log: DataFrame) -> DataFrame:
    """Each customer's risk level as periods without gaps: ``customer_id, period, risk_level, valid_from, valid_to, predictions,
    max_probability``.

    The level follows from the probability. Runs of one level are found day by day; a customer's days then join their runs
    where the level goes on, which are few rows even for a customer scored all day long."""
    rows = log.where("customer_id is not null and churn_probability is not null").dropDuplicates(["id"]).select(
        "customer_id", "id", "ts", F.to_date("ts").alias("day"), "churn_probability", risk_level("churn_probability").alias("risk_level"))

    def numbered(frame: DataFrame, window, name: str) -> DataFrame:
        changed = F.coalesce(F.col("risk_level") != F.lag("risk_level").over(window), F.lit(True)).cast("int")
        return frame.withColumn("_changed", changed).withColumn(name, F.sum("_changed").over(window).cast("int")).drop("_changed")

    by_day = numbered(rows, Window.partitionBy("customer_id", "day").orderBy("ts", "id"), "run")
    runs = by_day.groupBy("customer_id", "day", "run", "risk_level").agg(
        F.min("ts").alias("valid_from"), F.count("*").alias("predictions"), F.max("churn_probability").alias("max_probability"))
    joined = numbered(runs, Window.partitionBy("customer_id").orderBy("day", "run"), "period")
    periods = joined.groupBy("customer_id", "period", "risk_level").agg(
        F.min("valid_from").alias("valid_from"), F.sum("predictions").alias("predictions"), F.max("max_probability").alias("max_probability"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("period"))
    return periods.select("customer_id", "period", "risk_level", "valid_from", following.alias("valid_to"), "predictions", "max_probability")


def result_pages(log: DataFrame, page_size: int = 10, sort_column: str = "churn_probability", descending: bool = True,
                 risk: str | None = None, decision: bool | None = None, pieces: int = 64) -> DataFrame:
    """The rows of every scored batch in pages of ``page_size``, sorted by a numeric column (nulls last, ties by id), optionally
    only those of one risk level or decision.

    The range of the sort column is cut into ``pieces``. A batch numbers the rows of each piece apart, and the pieces before
    it say where it starts."""
    rows = log.where(F.col("batch_id").isNotNull())
    if risk is not None:
        rows = rows.where(F.col("risk_level") == risk)
    if decision is not None:
        rows = rows.where(F.col("churn_prediction") == decision)
    rows = rows.dropDuplicates(["id"]).select("batch_id", "id", "customer_id", "churn_probability", "churn_prediction", "risk_level",
                                              F.col(sort_column).cast("double").alias("_by"))
    low, high = log.agg(F.min(F.col(sort_column).cast("double")), F.max(F.col(sort_column).cast("double"))).first()
    place = F.floor((F.col("_by") - F.lit(low)) / F.lit(((high or 0) - (low or 0)) or 1.0) * pieces)
    order = F.col("_by").desc_nulls_last() if descending else F.col("_by").asc_nulls_last()
    dealt = rows.withColumn("_piece", F.coalesce(-place if descending else place, F.lit(pieces + 1)))
    before = Window.partitionBy("batch_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("batch_id", "_piece").agg(F.count("*").alias("_n")).select(
        "batch_id", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("batch_id", "_piece").orderBy(order, "id"))
    place_in_batch: Column = F.col("_start") + F.col("_own") - 1
    return dealt.withColumn("_own", own).join(starts, ["batch_id", "_piece"]).select(
        "batch_id", (F.floor(place_in_batch / page_size) + 1).cast("int").alias("page"),
        (place_in_batch % page_size + 1).cast("int").alias("position"),
        "id", "customer_id", "churn_probability", "churn_prediction", "risk_level")


def _with_best_two(frame: DataFrame, window, value: str, best: str, second: str) -> DataFrame:
    """The greatest and second greatest ``value`` up to each row of ``window``. Every value but the greatest loses once against
    the greatest before it, on arrival or when it is replaced, so the second greatest is the greatest loser."""
    before = F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    lost = F.when(before.isNotNull() & F.col(value).isNotNull(), F.least(before, F.col(value)))
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return frame.withColumn("_lost", lost).withColumns({best: F.max(value).over(so_far), second: F.max("_lost").over(so_far)}).drop("_lost")


def history_features(log: DataFrame) -> DataFrame:
    """What the log held about a customer at the moment of each prediction: ``id, customer_id, ts, earlier_scores,
    last_probability, mean_probability, max_probability, last_ts``.

    A score is known from its ``created_at`` on, so a score inserted late is missing from the predictions made before. Each
    prediction is a question at its ``ts`` and, if it has a probability, news at its ``created_at``. Both are put in one order
    of time per customer and day; a day starts from the totals of the customer's days before. A prediction never counts itself,
    also where a clock put its insertion before its ``ts``: then the second best takes the place of its own values. Means are
    taken over exact decimal sums, so they don't depend on the order of rows."""
    rows = log.where(F.col("customer_id").isNotNull()).dropDuplicates(["id"])
    moment = lambda column, news: F.struct(F.col(column).alias("at"), F.lit(news).alias("news"))
    events = rows.select(
        "customer_id", "id", "ts", "created_at", "churn_probability", F.explode(F.array(moment("ts", False), moment("created_at", True))).alias("_e"),
    ).select("*", "_e.at", "_e.news", F.to_date("_e.at").alias("day")).where(~F.col("news") | F.col("churn_probability").isNotNull())
    exact = F.col("churn_probability").try_cast("decimal(28,20)")
    events = events.withColumns({
        "_amount": F.when(F.col("news"), exact),
        "_latest": F.when(F.col("news"), F.struct("ts", "id", "churn_probability")),
        "_highest": F.when(F.col("news"), F.struct("churn_probability", "id")),
    })
    # At one instant questions come first: news of that instant isn't known yet.
    by_day = Window.partitionBy("customer_id", "day").orderBy("at", "news", "id")
    running = events.withColumns({"_n": F.count("_amount").over(by_day), "_sum": F.sum("_amount").over(by_day)})
    days = Window.partitionBy("customer_id").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    for name in ("latest", "highest"):
        running = _with_best_two(running, by_day, f"_{name}", f"_{name}_1", f"_{name}_2")
    totals = running.groupBy("customer_id", "day").agg(
        F.count("_amount").alias("_day_n"), F.sum("_amount").alias("_day_sum"),
        *[F.max(f"_{name}_{place}").alias(f"_{name}_{place}") for name in ("latest", "highest") for place in (1, 2)])
    carried = {"_n_0": F.sum("_day_n").over(earlier), "_sum_0": F.sum("_day_sum").over(earlier)}
    for name in ("latest", "highest"):
        totals = _with_best_two(totals, days, f"_{name}_1", f"_{name}_top", f"_{name}_next")
        carried[f"_{name}_3"] = F.lag(f"_{name}_top").over(days)
        carried[f"_{name}_4"] = F.greatest(F.lag(f"_{name}_next").over(days), F.max(f"_{name}_2").over(earlier))
    questions = running.where(~F.col("news")).join(totals.select("customer_id", "day", *[v.alias(k) for k, v in carried.items()]), ["customer_id", "day"])

    own = F.col("churn_probability").isNotNull() & (F.col("created_at") < F.col("ts"))

    def best_other(name: str) -> Column:
        today, before = F.col(f"_{name}_1"), F.col(f"_{name}_3")
        loser = F.when(today.isNotNull() & before.isNotNull(), F.least(today, before))
        first, second = F.greatest(today, before), F.greatest(loser, F.col(f"_{name}_2"), F.col(f"_{name}_4"))
        return F.when(first["id"] == F.col("id"), second).otherwise(first)

    count = F.col("_n") + F.coalesce("_n_0", F.lit(0)) - own.cast("long")
    total = F.coalesce("_sum", F.lit(0)) + F.coalesce("_sum_0", F.lit(0)) - F.when(own, exact).otherwise(0)
    found = questions.select("id", "customer_id", "ts", count.alias("earlier_scores"), total.cast("double").alias("_total"),
                             best_other("latest").alias("_last"), best_other("highest").alias("_high"))
    return found.select(
        "id", "customer_id", "ts", "earlier_scores", F.col("_last.churn_probability").alias("last_probability"),
        F.try_divide("_total", F.col("earlier_scores").cast("double")).alias("mean_probability"),
        F.col("_high.churn_probability").alias("max_probability"), F.col("_last.ts").alias("last_ts"))


def high_risk_entries(counted: DataFrame) -> DataFrame:
    """The rows with which a customer becomes high risk, numbered per customer in ``trigger``.

    ``counted`` holds each customer's rows that count, with ``day`` (of ``created_at``), the flag ``high``, and what was known
    before them: ``was_high`` and ``raised`` (triggers so far). Days are cut down to the rows where the flag changes, so only
    those of a customer meet in one task."""
    order = ["created_at", "id"]
    before = F.lag("high").over(Window.partitionBy("customer_id", "day").orderBy(*order))
    turns = counted.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("high")))
    whole = Window.partitionBy("customer_id").orderBy(*order)
    last = F.coalesce(F.lag("high").over(whole), F.col("was_high"), F.lit(False))
    raised = turns.withColumn("_last", last).where(F.col("high") & ~F.col("_last"))
    number = F.coalesce("raised", F.lit(0)) + F.row_number().over(whole)
    return raised.select("id", "customer_id", "ts", "created_at", "churn_probability", number.cast("long").alias("trigger"))
