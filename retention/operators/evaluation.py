"""Judging logged churn scores against known outcomes.

Every report starts from the *scored set*: each labelled customer joined to its
latest logged score. The latest row per customer is a grouped ``max`` of a
(ts, id, ...) struct, combined map-side, so a monitoring probe that owns a tenth
of the log, or the anonymous rows, never pile into one task. Curves and AUCs
use the bucketed prefix sums of ``retention.functions.ranks`` rather than a
window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.exprs import count_if, ratio, share_ratio, tidy_category
from retention.functions.ranks import cumulative, places

SCORE_FIELDS = ["churn_probability", "churn_prediction", "risk_level", "confidence", "model_version"]


def latest_scores(predictions: DataFrame, require: str = "churn_probability", by: list[str] | None = None) -> DataFrame:
    """Per customer (and ``by`` columns), the logged row with the greatest (ts, id) among
    rows where ``require`` is non-null. Repeated inserts need no de-duplication: copies are equal."""
    keys = ["customer_id", *(by or [])]
    fields = [c for c in SCORE_FIELDS if c not in keys]
    latest = F.max(F.struct(F.col("ts"), F.col("id"), *[F.col(c) for c in fields])).alias("_last")
    return (
        predictions.where(F.col("customer_id").isNotNull() & F.col(require).isNotNull())
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, F.col("_last.ts").alias("ts"), F.col("_last.id").alias("id"),
                *[F.col(f"_last.{c}").alias(c) for c in fields])
    )


def scored_set(customers: DataFrame, predictions: DataFrame, require: str = "churn_probability",
               by: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Labelled customers (one row each) joined to their latest logged score."""
    labelled = customers.where(F.col("Exited").isNotNull()).select("CustomerId", "Exited", *(keep or []))
    scores = latest_scores(predictions, require, by)
    return labelled.join(scores, labelled["CustomerId"] == scores["customer_id"], "inner").drop("customer_id")


def _confusion_aggs(label: Column, predicted: Column) -> list[Column]:
    pos = label == F.lit(1)
    neg = label == F.lit(0)
    return [
        F.count(F.lit(1)).alias("customers"),
        count_if(pos & predicted).alias("tp"),
        count_if(neg & predicted).alias("fp"),
        count_if(neg & ~predicted).alias("tn"),
        count_if(pos & ~predicted).alias("fn"),
    ]


def _rates() -> dict[str, Column]:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return {
        "accuracy": share_ratio(tp + tn, F.col("customers")),
        "precision": share_ratio(tp, tp + fp),
        "recall": share_ratio(tp, tp + fn),
        "f1": share_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    }


def binary_metrics(scored: DataFrame, threshold: float = 0.5, groups: list[str] | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1, churn predicted when p > threshold."""
    predicted = F.col("churn_probability") > F.lit(threshold)
    aggs = _confusion_aggs(F.col("Exited"), predicted)
    counts = scored.groupBy(*groups).agg(*aggs) if groups else scored.agg(*aggs)
    return counts.withColumns(_rates())


def score_counts(scored: DataFrame, groups: list[str] | None = None, score: str = "churn_probability") -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    return scored.groupBy(*(groups or []), score).agg(
        count_if(F.col("Exited") == 1).alias("pos"), count_if(F.col("Exited") == 0).alias("neg")
    )


def auc_by(scored: DataFrame, groups: list[str] | None = None, score: str = "churn_probability") -> DataFrame:
    """Exact ROC AUC (Mann-Whitney, ties count half) per group: positives, negatives, auc.

    auc is null when a class is empty."""
    groups = groups or []
    ranked = cumulative(score_counts(scored, groups, score), groups, score, ["pos", "neg"], descending=True)
    above = F.col("cum_pos") - F.col("pos")
    wins = F.col("neg") * (above.cast("double") + F.col("pos") * F.lit(0.5))
    aggs = [F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("_wins")]
    summed = ranked.groupBy(*groups).agg(*aggs) if groups else ranked.agg(*aggs)
    auc = ratio(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives"))
    return summed.select(*groups, F.col("positives").cast("bigint").alias("positives"),
                         F.col("negatives").cast("bigint").alias("negatives"), auc.alias("auc"))


def roc_auc(scored: DataFrame) -> DataFrame:
    return auc_by(scored)


def _curve_base(scored: DataFrame) -> DataFrame:
    return cumulative(score_counts(scored), [], "churn_probability", ["pos", "neg"], descending=True)


def roc_curve(scored: DataFrame) -> DataFrame:
    """TPR and FPR at every distinct score threshold (predicted when p >= t)."""
    c = _curve_base(scored)
    return c.select(
        F.col("churn_probability").alias("threshold"),
        share_ratio(F.col("cum_pos"), F.col("total_pos")).alias("tpr"),
        share_ratio(F.col("cum_neg"), F.col("total_neg")).alias("fpr"),
    )


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at every distinct threshold, with the prevalence baseline."""
    c = _curve_base(scored)
    return c.select(
        F.col("churn_probability").alias("threshold"),
        ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        share_ratio(F.col("cum_pos"), F.col("total_pos")).alias("recall"),
        ratio(F.col("total_pos"), F.col("total_pos") + F.col("total_neg")).alias("prevalence"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Actual outcome by logged decision: always four rows, zero-filled."""
    label, decided = F.col("Exited"), F.col("churn_prediction")
    cells = {
        "c_0_f": count_if((label == 0) & ~decided), "c_0_t": count_if((label == 0) & decided),
        "c_1_f": count_if((label == 1) & ~decided), "c_1_t": count_if((label == 1) & decided),
    }
    counts = scored.agg(*[v.alias(k) for k, v in cells.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(int(k[2])).cast("bigint").alias("actual"), F.lit(k[4] == "t").alias("predicted"),
                 F.col(k).alias("customers"))
        for k in cells
    ])).alias("cell"))
    return stacked.select("cell.*")


def calibration_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score and observed churn share in right-closed equal-width bins; empty bins absent."""
    p = F.col("churn_probability")
    b = F.greatest(F.ceil(p * F.lit(bins)) - F.lit(1), F.lit(0)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.col("Exited").cast("double")).alias("positive_share"),
    )


def leaderboard(customers: DataFrame, predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per model version, metrics on each customer's latest score from that version; best by AUC."""
    scored = scored_set(customers, predictions, by=["model_version"])
    metrics = binary_metrics(scored, threshold, ["model_version"])
    aucs = auc_by(scored, ["model_version"]).select("model_version", "auc")
    board = metrics.join(aucs, "model_version", "left")
    # The board has one row per model version, so ranking it in one window is cheap.
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model_version").desc())
    return (
        board.withColumn("best", (F.row_number().over(order) == 1) & F.col("auc").isNotNull())
        .select("model_version", "customers", "accuracy", "precision", "recall", "f1", "auc", "best")
    )


def score_by_outcome(scored: DataFrame) -> DataFrame:
    p = F.col("churn_probability")
    return scored.groupBy("Exited").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(p).alias("mean_probability"),
        F.min(p).alias("min_probability"), F.max(p).alias("max_probability"),
    )


SWEEP_THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9]


def threshold_sweep(scored: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Decisions (p >= t) at each threshold, with the customers whose decision flips from the step before."""
    p, pos = F.col("churn_probability"), F.col("Exited") == 1
    aggs = [count_if(pos).alias("positives")]
    for i, t in enumerate(thresholds):
        aggs += [count_if(p >= t).alias(f"pred_{i}"), count_if((p >= t) & pos).alias(f"tp_{i}")]
        if i:
            aggs.append(count_if((p >= thresholds[i - 1]) & (p < t)).alias(f"flip_{i}"))
    wide = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"pred_{i}").alias("predicted"),
            share_ratio(F.col(f"tp_{i}"), F.col(f"pred_{i}")).alias("precision"),
            share_ratio(F.col(f"tp_{i}"), F.col("positives")).alias("recall"),
            (F.col(f"flip_{i}") if i else F.lit(None).cast("bigint")).alias("flips"),
        )
        for i, t in enumerate(thresholds)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Right-closed age bands for the fairness audit: (0, 35], (35, 50], (50, 65], (65, 100].
FAIRNESS_AGE_EDGES = [0, 35, 50, 65, 100]


def _band(age: Column, edges: list[int]) -> Column:
    out = F.lit(None).cast("string")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        out = F.when((age > lo) & (age <= hi), F.lit(f"{lo}-{hi}")).otherwise(out)
    return out


def protected_groups(scored: DataFrame) -> DataFrame:
    """One row per customer and protected attribute it has a group for."""
    pairs = F.array(
        F.struct(F.lit("Gender").alias("attribute"), tidy_category("Gender").alias("grp")),
        F.struct(F.lit("Geography").alias("attribute"), tidy_category("Geography").alias("grp")),
        F.struct(F.lit("age_band").alias("attribute"), _band(F.col("Age"), FAIRNESS_AGE_EDGES).alias("grp")),
    )
    return (
        scored.select("Exited", "churn_probability", F.explode(pairs).alias("g"))
        .select("Exited", "churn_probability", "g.attribute", "g.grp")
        .where(F.col("grp").isNotNull())
    )


def group_fairness(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    groups = protected_groups(scored)
    keys = ["attribute", "grp"]
    metrics = binary_metrics(groups, threshold, keys).withColumns({
        "base_rate": ratio(F.col("tp") + F.col("fn"), F.col("customers")),
        "predicted_rate": ratio(F.col("tp") + F.col("fp"), F.col("customers")),
    })
    aucs = auc_by(groups, keys).select(*keys, F.coalesce(F.col("auc"), F.lit(0.0)).alias("auc"))
    return metrics.join(aucs, keys, "left").select(
        *keys, "customers", "base_rate", "predicted_rate", "accuracy", "precision", "recall", "auc"
    )


def fairness_gaps(fairness: DataFrame, max_gap: float = 0.1) -> DataFrame:
    return fairness.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("groups"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    ).withColumn("gap", F.col("max_accuracy") - F.col("min_accuracy")).withColumn(
        "flagged", F.col("gap") > F.lit(max_gap))


CONTACT_COST = 50.0
KEPT_CUSTOMER_VALUE = 500.0
KEPT_SHARE = 0.6


def campaign_value(scored: DataFrame, cost: float = CONTACT_COST, value: float = KEPT_CUSTOMER_VALUE, kept: float = KEPT_SHARE) -> DataFrame:
    """How far down the ranked scores a retention campaign pays, per tenth of the customers.

    Contacting a customer costs ``cost``; of the churners contacted, the share ``kept`` stays and saves ``value`` each. Customers
    and lowest probability are those of the tenth; ``reached`` (share of all churners), ``lift`` (churn rate over the
    overall one), ``cost`` and ``net_savings`` run from the first tenth on. ``best`` marks where a campaign should stop, if it
    pays at all."""
    ranked = places(scored.select("CustomerId", "Exited", "churn_probability"), [F.col("churn_probability").desc(), F.col("CustomerId").asc()])
    n = ranked.count()
    # Whole numbers only: 10 * place / n may round to just above a whole tenth.
    tenth = F.expr(f"(10 * place + {n - 1}) div {max(n, 1)}").cast("int")
    tenths = ranked.groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("customers"), count_if(F.col("Exited") == 1).alias("churners"), F.min("churn_probability").alias("min_probability"))
    # At most ten rows from here on.
    so_far = Window.orderBy("tenth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    people, lost = F.sum("customers").over(so_far), F.sum("churners").over(so_far)
    all_people, all_lost = F.sum("customers").over(whole), F.sum("churners").over(whole)
    report = tenths.select(
        "*", ratio(lost, all_lost).alias("reached"), F.try_divide(ratio(lost, people), ratio(all_lost, all_people)).alias("lift"),
        (people * F.lit(cost)).alias("cost"), (lost * F.lit(kept * value) - people * F.lit(cost)).alias("net_savings"))
    top = F.first("tenth").over(Window.orderBy(F.col("net_savings").desc(), "tenth"))
    return report.withColumn("best", (F.col("net_savings") > 0) & (F.col("tenth") == top))
