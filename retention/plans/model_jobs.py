"""Jobs that prepare customers, train, compare, calibrate and apply churn models, and segment customers."""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import quality as qa
from retention.operators import scoring_inputs as si
from retention.operators import segments as sg
from retention.operators import training as tr
from retention.operators import uploads as up
from retention.operators.evaluation import auc_by, binary_metrics
from retention.operators.explore import outlier_report
from retention.operators.scoring_reports import (
    append_new_rows,
    batch_log_rows,
    export_scores,
    prediction_log_rows,
)
from retention.plans.common import utc
from retention.session import state_path
from retention.sources import customers as cs
from retention.sources import logs
from retention.sources.tables import read_or_empty

CALIBRATION_FOLDS = 3
MODEL_KINDS = ["logistic", "forest", "boosted"]
BUNDLE_VERSION = "2.1.0"
TRAINING_COLUMNS = [*tr.MATRIX_FEATURES, "Exited"]


def _labelled(spark, root, columns=None):
    utc(spark)
    return tr.labelled_customers(cs.customers(spark, root, columns=columns))


def clean_customers(spark: SparkSession, root: str, stage: str | None = None) -> DataFrame:
    """Model-ready customers. Writes the missing-value and outlier reports, the fitted preparation,
    gates the result (no nulls or infinities, minority share >= 0.1) and overwrites the cleaned stage."""
    raw = cs.raw_customers(spark, root)
    target = stage or state_path(spark, "stages", "cleaned", root=root)
    qa.missing_report(raw).write.mode("overwrite").parquet(target + "_missing_report")
    df = _labelled(spark, root)
    prep = tr.fit_cleaning(df)
    outlier_report(prep.filled(df)).write.mode("overwrite").parquet(target + "_outlier_report")
    spark.createDataFrame([(prep.to_json(),)], "preparation string").coalesce(1).write.mode("overwrite").json(
        target + "_preparation")
    cleaned = prep.transform(df)
    gate = qa.check_processed(cleaned).first()
    if not gate["passed"]:
        raise ValueError(f"cleaned customers failed the gate: {gate.asDict()}")
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def training_matrix(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Complete rows for tree models: nulls filled as in ``clean_customers``, own units kept, categories as codes. The codes, the
    feature order and the fitted fills are saved beside the matrix, so that scoring encodes alike (``encode_for_scoring``)."""
    df = tr.compact(_labelled(spark, root))
    prep = tr.fit_cleaning(df)
    filled = prep.filled(df)
    codes = tr.category_codes(filled, ["Geography", "Gender"])
    target = out_root or state_path(spark, "training_matrix", root=root)
    saved = json.dumps({"features": tr.MATRIX_FEATURES, "codes": codes, "preparation": prep.to_json()})
    spark.createDataFrame([(saved,)], "encoding string").coalesce(1).write.mode("overwrite").json(f"{target}/encoding")
    tr.encoded(filled, codes).select("CustomerId", *tr.MATRIX_FEATURES, "Exited").write.mode("overwrite").parquet(f"{target}/rows")
    return spark.read.parquet(f"{target}/rows")


def encode_for_scoring(customers: DataFrame, matrix_root: str) -> DataFrame:
    """Encode customers as the training matrix stored at ``matrix_root`` was, in its feature order."""
    saved = json.loads(customers.sparkSession.read.json(f"{matrix_root}/encoding").first()["encoding"])
    filled = tr.CleaningModel.from_json(saved["preparation"]).filled(customers)
    return tr.encoded(filled, saved["codes"]).select("CustomerId", *saved["features"])


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return tr.stratified_split(_labelled(spark, root), test_size, seed).select("CustomerId", "Exited", "part")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return tr.class_weights(_labelled(spark, root))


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    df = _labelled(spark, root)
    prep = tr.fit_cleaning(df)
    model = tr.fit_model("logistic", tr.assemble(prep.transform(df)))
    rows = [(f, float(c)) for f, c in zip(tr.MODEL_FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def cross_validate(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    df = _labelled(spark, root, TRAINING_COLUMNS)
    rows = tr.cross_validated_auc(df, "logistic", folds, seed)
    aucs = [r[2] for r in rows]
    mean = sum(aucs) / len(aucs)
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5
    out = [(k, n, a, None) for k, n, a in rows] + [(-1, sum(r[1] for r in rows), mean, std)]
    return spark.createDataFrame(out, "fold int, customers bigint, auc double, auc_std double")


def _split_prepared(spark, root, seed=42, unseen=None):
    """Training part, test part and fitted preparation; customers where ``unseen`` holds are in neither part."""
    people = _labelled(spark, root, TRAINING_COLUMNS)
    people = people if unseen is None else people.where(~unseen)
    df = tr.compact(tr.stratified_split(people, 0.2, seed))
    train, test = df.where("part = 'train'"), df.where("part = 'test'")
    prep = tr.fit_cleaning(train)
    return train, test, prep


def _fit_and_score(spark, root, kind, **params):
    train, test, prep = _split_prepared(spark, root)
    model = tr.fit_model(kind, tr.assemble(prep.transform(train)), **params)
    scored = tr.probability(model, tr.assemble(prep.transform(test)))
    return model, scored.select("CustomerId", "Exited", "probability")


def fit_forest(spark: SparkSession, root: str, num_trees: int = 100) -> DataFrame:
    return _fit_and_score(spark, root, "forest", num_trees=num_trees)[1]


def fit_boosted(spark: SparkSession, root: str, num_trees: int = 100) -> DataFrame:
    return _fit_and_score(spark, root, "boosted", num_trees=num_trees)[1]


def tree_importances(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    train, _, prep = _split_prepared(spark, root)
    ready = tr.assemble(prep.transform(train)).cache()
    kinds, rows = ["forest", "boosted"], []
    for kind, model in zip(kinds, tr.in_parallel([lambda k=k: tr.fit_model(k, ready) for k in kinds])):
        ranked = sorted(tr.importances(model), key=lambda t: (-t[1], t[0]))[:top]
        rows += [(kind, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def _platt(folds: list[tr.Fold], models: list) -> list[tuple[float, float]]:
    """Slope and intercept of a sigmoid map per fold, fitted on the scores of customers that the fold's model has not seen."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    raw = tr.held_out_scores(folds, models).withColumn("label", F.col("Exited").cast("double"))
    scores = VectorAssembler(inputCols=["churn_probability"], outputCol="_s").transform(raw)

    def one(fold):
        sigmoid = LogisticRegression(featuresCol="_s", labelCol="label", regParam=0.0, maxIter=200).fit(scores.where(F.col("fold") == fold.index))
        return float(sigmoid.coefficients[0]), float(sigmoid.intercept)

    return tr.in_parallel([lambda f=f: one(f) for f in folds])


def _calibrated(customers: DataFrame, preps: list[tr.CleaningModel], models: list, maps: list[tuple[float, float]]) -> DataFrame:
    """``calibrated_probability`` per customer: the mean of the folds' mapped scores."""
    result = None
    for prep, model, (slope, intercept) in zip(preps, models, maps):
        mapped = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(slope) * F.col("probability") + F.lit(intercept))))
        scored = tr.probability(model, tr.assemble(prep.transform(customers))).select("CustomerId", mapped.alias("_c"))
        result = scored if result is None else result.unionByName(scored)
    return result.groupBy("CustomerId").agg(F.avg("_c").alias("calibrated_probability"))


def calibrate_model(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Sigmoid (Platt) calibration over three folds of the training part, scored on the test part. The model is of the kind
    that the saved bundle has, unless ``kind`` names another."""
    kind = kind or _bundle(spark, root, None)[2]["kind"]
    train, test, prep = _split_prepared(spark, root)

    def fitted_folds():
        folds = tr.prepared_folds(train, CALIBRATION_FOLDS, 42)
        return folds, tr.fold_models(folds, kind)

    # The model of the whole training part and those of the folds don't need each other, so they are fitted side by side.
    model, (folds, models) = tr.in_parallel([lambda: tr.fit_model(kind, tr.assemble(prep.transform(train))), fitted_folds])
    raw = tr.probability(model, tr.assemble(prep.transform(test))).select(
        "CustomerId", "Exited", F.col("probability").alias("raw_probability"))
    return raw.join(_calibrated(test, [fold.prep for fold in folds], models, _platt(folds, models)), "CustomerId")


# Small tuning grids for routine training; the full grids are far costlier.
TRAIN_GRIDS = {"forest": [{"num_trees": 100, "max_depth": 10}, {"num_trees": 100, "max_depth": 20}],
               "boosted": [{"num_trees": 50, "max_depth": 3}, {"num_trees": 100, "max_depth": 3}]}


def _tuned(folds: list[tr.Fold], kind: str) -> tuple[dict, list]:
    """The setting with the highest mean AUC over the folds, and its model per fold."""
    grid = TRAIN_GRIDS.get(kind, [{}])
    models = tr.in_parallel([lambda p=p: tr.fold_models(folds, kind, 42, **p) for p in grid], threads=2)
    aucs = tr.in_parallel([lambda m=m: tr.held_out_aucs(folds, m) for m in models]) if len(grid) > 1 else []
    means = [sum(auc for _, _, auc in some) / len(folds) for some in aucs] or [0.0]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    return grid[best], models[best]


# Full tuning grids, in grid order. A depth of None means unlimited.
FOREST_GRID = {"num_trees": [100, 200, 300], "max_depth": [10, 20, None], "min_split": [2, 5, 10],
               "min_leaf": [1, 2, 4]}
BOOSTED_GRID = {"num_trees": [100, 200, 300], "max_depth": [3, 6, 9], "learning_rate": [0.01, 0.1, 0.2],
                "row_sample": [0.8, 0.9, 1.0], "column_sample": [0.8, 0.9, 1.0]}
UNLIMITED_DEPTH = 30  # the deepest tree Spark grows
TUNE_COLUMNS = ["num_trees", "max_depth", "min_split", "min_leaf", "learning_rate", "row_sample", "column_sample"]


def grid_settings(grid: dict) -> list[dict]:
    """Every combination of a grid, the last key varying fastest."""
    import itertools
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]


def _fit_params(kind: str, setting: dict) -> tuple:
    """Spark parameters of a setting. Forest ``min_split`` has no Spark counterpart, so settings that differ
    only there share one fit."""
    params = {k: v for k, v in setting.items() if not (kind == "forest" and k == "min_split")}
    if "max_depth" in params and params["max_depth"] is None:
        params["max_depth"] = UNLIMITED_DEPTH
    return tuple(sorted(params.items()))


def tune_models(spark: SparkSession, root: str, grids: dict | None = None, folds: int = 3, seed: int = 42,
                threads: int = 4) -> DataFrame:
    """Grid-search forest and boosted-tree settings by mean ROC AUC over stratified folds of the training
    part, each fold prepared on its other folds; ``best`` marks the highest mean per model (first in grid
    order on ties). Fits of different settings run side by side from ``threads`` threads."""
    grids = grids or {"forest": FOREST_GRID, "boosted": BOOSTED_GRID}
    train, _, _ = _split_prepared(spark, root, seed)
    tuning = tr.prepared_folds(train, folds, seed)
    rows = []
    for kind, grid in grids.items():
        settings = grid_settings(grid)
        fits = list(dict.fromkeys(_fit_params(kind, st) for st in settings))
        scores = tr.in_parallel([lambda p=p: tr.fold_aucs(tuning, kind, seed, **dict(p)) for p in fits], threads)
        mean_auc = {p: sum(a for _, _, a in sc) / len(sc) for p, sc in zip(fits, scores)}
        aucs = [mean_auc[_fit_params(kind, st)] for st in settings]
        best = max(range(len(settings)), key=lambda i: (aucs[i], -i))
        for i, (st, auc) in enumerate(zip(settings, aucs)):
            values = [st.get(c) for c in TUNE_COLUMNS]
            values = [None if v is None else (int(v) if j < 4 else float(v)) for j, v in enumerate(values)]
            rows.append((kind, *values, float(auc), i == best))
    schema = ("model string, num_trees int, max_depth int, min_split int, min_leaf int, learning_rate double, "
              "row_sample double, column_sample double, cv_auc double, best boolean")
    return spark.createDataFrame(rows, schema)


def _new_bundle_path(spark, root):
    return state_path(spark, "bundles", uuid.uuid4().hex, root=root)


def _bundle_history(spark, root):
    path = state_path(spark, "bundle_history", root=root)
    return path, read_or_empty(spark, path, "number long, path string, replaced string")


def current_bundle(spark: SparkSession, root: str) -> str | None:
    """Folder of the bundle that scoring uses; None if there is none yet."""
    return _bundle_history(spark, root)[1].agg(F.max_by("path", "number")).first()[0]


def use_bundle(spark: SparkSession, root: str, path: str) -> None:
    """Let scoring use the bundle at ``path`` from now on. The one before stays where it is and is noted, so it can come back."""
    history, known = _bundle_history(spark, root)
    number = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    row = spark.createDataFrame([(number, path, current_bundle(spark, root))], known.schema)
    row.coalesce(1).write.mode("append").parquet(history)


def restore_bundle(spark: SparkSession, root: str) -> str:
    """Go back to the bundle that the current one replaced; raises if there is none."""
    replaced = _bundle_history(spark, root)[1].agg(F.max_by("replaced", "number")).first()[0]
    if replaced is None:
        raise LookupError("the current bundle replaced none")
    use_bundle(spark, root, replaced)
    return replaced


def train_churn_model(spark: SparkSession, root: str, bundle: str | None = None, unseen: Column | None = None) -> DataFrame:
    """Fit logistic, forest and boosted models on a stratified split, compare them, and save the best
    (by test AUC) as a scoring bundle, with curves and a calibrated variant beside it.

    Without ``bundle`` the bundle gets a folder of its own and goes live when it is complete. Customers where ``unseen`` holds
    take no part."""
    train, test, prep = _split_prepared(spark, root, unseen=unseen)
    target = bundle or _new_bundle_path(spark, root)
    tuning_folds, cv_folds = tr.in_parallel([lambda n=n: tr.prepared_folds(train, n, 42) for n in (CALIBRATION_FOLDS, 5)])
    train_ready = tr.assemble(prep.transform(train)).cache()
    test_ready = tr.assemble(prep.transform(test)).cache()

    def evaluate(kind: str):
        params, tuned = _tuned(tuning_folds, kind)
        model, folds = tr.in_parallel([lambda: tr.fit_model(kind, train_ready, **params),
                                       lambda: tr.fold_aucs(cv_folds, kind, 42, **params)])
        scored = tr.compact(tr.probability(model, test_ready).select(
            "CustomerId", "Exited", F.col("probability").alias("churn_probability")))
        m = binary_metrics(scored).first()
        auc = auc_by(scored).first()["auc"]
        cv = [a for _, _, a in folds]
        mean = sum(cv) / len(cv)
        std = (sum((a - mean) ** 2 for a in cv) / len(cv)) ** 0.5
        return [kind, m["accuracy"], m["precision"], m["recall"], m["f1"], auc, mean, std], model, scored, tuned

    results = tr.in_parallel([lambda k=k: evaluate(k) for k in MODEL_KINDS], threads=3)
    rows = [r[0] for r in results]
    fitted = {r[0][0]: r[1:] for r in results}
    best = max(range(len(rows)), key=lambda i: (rows[i][5] if rows[i][5] is not None else -1, -i))
    for i, r in enumerate(rows):
        r.append(i == best)
    kind = rows[best][0]
    metrics = dict(zip(["accuracy", "precision", "recall", "f1", "auc", "cv_auc_mean", "cv_auc_std"], rows[best][1:8]))
    tr.save_bundle(spark, target, kind, fitted[kind][0], prep, BUNDLE_VERSION, metrics)
    from retention.operators import evaluation as ev
    curves = {"roc": ev.roc_curve, "pr": ev.pr_curve, "calibration": ev.calibration_curve}
    tr.in_parallel([lambda n=n, c=c, k=k: c(fitted[k][1]).write.mode("overwrite").parquet(f"{target}_curves/{n}/model={k}")
                    for k in fitted for n, c in curves.items()])
    report = spark.createDataFrame(
        [tuple(r) for r in rows], "model string, accuracy double, precision double, recall double, f1 double, "
                                  "auc double, cv_auc_mean double, cv_auc_std double, best boolean")
    report.coalesce(1).write.mode("overwrite").json(f"{target}_evaluation")
    _save_calibrated(spark, test, kind, fitted[kind], tuning_folds, target)
    if bundle is None:
        use_bundle(spark, root, target)
    return report


def retrain_model(spark: SparkSession, root: str) -> DataFrame:
    """Train a challenger and let it replace the scoring bundle only if it ranks unseen customers better than the deployed model.

    The deployed model is the version of the latest log row. Both are judged on the labelled customers whose id is divisible
    by five and whom that version has scored; the challenger never sees these ids in training."""
    held_out = F.pmod(F.col("CustomerId"), F.lit(5)) == 0
    log = logs.predictions(spark, root, distinct=False)
    latest = F.struct("ts", "id")
    champion = log.agg(F.max_by("model_version", latest)).first()[0]
    scored = log.where((F.col("model_version") == F.lit(champion)) & F.col("churn_probability").isNotNull()).groupBy(
        F.col("customer_id").alias("CustomerId")).agg(F.max_by("churn_probability", latest).alias("champion"))
    tested = tr.compact(_labelled(spark, root).where(held_out).join(scored, "CustomerId"))
    path = _new_bundle_path(spark, root)
    train_churn_model(spark, root, path, unseen=held_out)
    model, prep, _ = tr.load_bundle(spark, path)
    challenger = tr.probability(model, tr.assemble(prep.transform(tested))).select("Exited", F.col("probability").alias("churn_probability"))
    champion_auc = auc_by(tested.select("Exited", F.col("champion").alias("churn_probability"))).first()["auc"]
    challenger_auc = auc_by(challenger).first()["auc"]
    promoted = champion_auc is not None and challenger_auc is not None and challenger_auc > champion_auc
    if promoted:
        use_bundle(spark, root, path)
    return tested.agg(F.count("*").alias("customers"), F.count_if(F.col("Exited") == 1).alias("churners")).select(
        F.lit(champion).alias("champion_version"), "customers", "churners", F.lit(champion_auc).cast("double").alias("champion_auc"),
        F.lit(challenger_auc).cast("double").alias("challenger_auc"), F.lit(promoted).alias("promoted"))


def _save_calibrated(spark, test, kind, fitted, folds, target) -> None:
    """Save the calibrated variant beside the bundle: a bundle per tuning fold with its sigmoid map among the metrics, and
    raw and calibrated probabilities of the test part."""
    _, scored, models = fitted
    maps = _platt(folds, models)
    for fold, model, (slope, intercept) in zip(folds, models, maps):
        tr.save_bundle(spark, f"{target}_calibrated_models/fold={fold.index}", kind, model, fold.prep, BUNDLE_VERSION,
                       {"slope": slope, "intercept": intercept})
    raw = scored.withColumnRenamed("churn_probability", "raw_probability")
    raw.join(_calibrated(test, [fold.prep for fold in folds], models, maps), "CustomerId").write.mode("overwrite").parquet(f"{target}_calibrated")


def _bundle_path(spark, root, bundle):
    """The given or current bundle's folder. If there is no bundle yet, one is trained."""
    path = bundle or current_bundle(spark, root)
    try:
        if path:
            spark.read.json(f"{path}/meta")
            return path
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    train_churn_model(spark, root, path)
    return path or current_bundle(spark, root)


def _bundle(spark, root, bundle):
    return tr.load_bundle(spark, _bundle_path(spark, root, bundle))


def calibrated_probabilities(spark: SparkSession, customers: DataFrame, bundle: str) -> DataFrame:
    """``CustomerId`` and ``calibrated_probability`` by the calibrated models saved beside a bundle; nothing is fitted."""
    models, preps, metas = zip(*[tr.load_bundle(spark, f"{bundle}_calibrated_models/fold={fold}") for fold in range(CALIBRATION_FOLDS)])
    return _calibrated(customers, list(preps), list(models), [(meta["metrics"]["slope"], meta["metrics"]["intercept"]) for meta in metas])


def churn_forecast(spark: SparkSession, root: str, bundle: str | None = None) -> DataFrame:
    """Customers and balance that each country stands to lose, by the saved calibrated model."""
    path = _bundle_path(spark, root, bundle)
    utc(spark)
    people = cs.customers(spark, root)
    country = F.coalesce(tr.tidy_valid("Geography", tr.VALID_GEOGRAPHY), F.lit("Other"))
    balances = people.select("CustomerId", country.alias("country"), F.coalesce("Balance", F.lit(0.0)).alias("balance"))
    scored = balances.join(calibrated_probabilities(spark, people, path), "CustomerId")
    return scored.groupBy("country").agg(
        F.count("*").alias("customers"), F.sum("calibrated_probability").alias("expected_churners"), F.sum("balance").alias("balance"),
        F.sum(F.col("calibrated_probability") * F.col("balance")).alias("balance_at_risk"))


def _evenly(low: float, high: float, points: int = 50) -> list[float]:
    return [low + (high - low) * k / (points - 1) for k in range(points)]


#: Values tried for each input: the range that the scoring service accepts or commonly sees.
VARIED_INPUTS = {
    "Age": _evenly(18, 80), "Balance": _evenly(0, 250_000), "CreditScore": _evenly(300, 850), "Tenure": [float(k) for k in range(11)],
    "NumOfProducts": [1.0, 2.0, 3.0, 4.0], "HasCrCard": [0.0, 1.0], "IsActiveMember": [0.0, 1.0],
}


def partial_dependence(spark: SparkSession, root: str, bundle: str | None = None) -> DataFrame:
    """The saved model's mean probability over all customers when one input is set to each of its values in turn. The changed
    copies of a customer are made, scored and averaged within one scan; none is stored."""
    model, prep, _ = _bundle(spark, root, bundle)
    utc(spark)
    tried = [(name, point, value) for name, values in VARIED_INPUTS.items() for point, value in enumerate(values)]
    trial = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(p).alias("point"), F.lit(v).alias("value")) for n, p, v in tried])
    people = cs.customers(spark, root, columns=[*tr.MATRIX_FEATURES]).withColumn("_trial", F.explode(trial)).select("*", "_trial.*")
    changed = {name: F.when(F.col("feature") == name, F.col("value")).otherwise(F.col(name).cast("double")) for name in VARIED_INPUTS}
    scored = tr.probability(model, tr.assemble(prep.transform(people.withColumns(changed), keep=["feature", "point", "value"])))
    return scored.groupBy("feature", "point", "value").agg(F.round(F.avg("probability"), 12).alias("mean_probability"))


def score_customers(spark: SparkSession, root: str, bundle: str | None = None, threshold: float = 0.7,
                    log_root: str | None = None) -> DataFrame:
    """Score every customer with the saved bundle and log the rows and one batch summary."""
    model, prep, meta = _bundle(spark, root, bundle)
    utc(spark)
    people = cs.customers(spark, root)
    scored = tr.score_with_bundle(model, prep, meta["version"], people, ["CustomerId"], threshold)
    target = log_root or state_path(spark, "service_logs", root=root)
    batch = f"batch_{uuid.uuid4().hex[:12]}"
    key = F.col("CustomerId")
    logged = prediction_log_rows(scored, F.lit(batch), key, key, dt.datetime.now(dt.timezone.utc))
    started = time.monotonic()
    logged.write.mode("append").parquet(f"{target}/prediction_log")
    elapsed_ms = 1000 * (time.monotonic() - started)
    batch_log_rows(logged, elapsed_ms).write.mode("append").parquet(f"{target}/batch_log")
    return scored


def shadow_test(spark: SparkSession, root: str, bundle: str | None = None, threshold: float = 0.7) -> DataFrame:
    """How decisions would change if the saved model took over: the inputs kept in the prediction log are scored again, and both
    probabilities are cut at ``threshold``. One row per logged model version."""
    model, prep, meta = _bundle(spark, root, bundle)
    utc(spark)
    replayed = si.replayable(logs.predictions(spark, root, distinct=False)).withColumnsRenamed(
        {"churn_probability": "logged", "model_version": "logged_version"})
    scored = tr.score_with_bundle(model, prep, meta["version"], replayed, ["logged_version", "logged"], threshold)
    new, old = F.col("churn_prediction"), F.col("logged") >= threshold
    mean = lambda value: F.round(F.avg(value), 12)
    return scored.groupBy(F.col("logged_version").alias("model_version")).agg(
        F.count("*").alias("replayed"), mean("logged").alias("logged_mean"), mean("churn_probability").alias("new_mean"),
        mean(F.abs(F.col("churn_probability") - F.col("logged"))).alias("mean_change"), F.count_if(old).alias("logged_churners"),
        F.count_if(new).alias("new_churners"), F.count_if(new & ~old).alias("to_churn"), F.count_if(old & ~new).alias("to_stay"))


def normalize_upload(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return up.normalize_upload(logs.upload_lines(spark, root))


def validate_upload_records(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return up.reasons(up.raw_fields(logs.upload_lines(spark, root)))


def scored_uploads(records: DataFrame, model, prep, version: str, threshold: float = 0.7) -> DataFrame:
    """Score the valid records; rejected ones keep null scores."""
    valid = records.where("valid").withColumn("CustomerId", F.lit(None).cast("bigint"))
    scored = tr.score_with_bundle(model, prep, version, valid, ["upload_id", "line_no"], threshold)
    out = records.select("upload_id", "line_no", "valid").join(scored, ["upload_id", "line_no"], "left")
    return out.select("upload_id", "line_no", F.when(F.col("valid"), "valid").otherwise("rejected").alias("status"),
                      "churn_probability", "churn_prediction", "risk_level", "confidence")


def score_uploads(spark: SparkSession, root: str, bundle: str | None = None, out_root: str | None = None,
                  threshold: float = 0.7, log_root: str | None = None) -> DataFrame:
    """Parse, validate and score uploaded files; quarantine rejected lines, export and log scored rows.

    The log takes each upload as a batch of its own; an upload that is scored again is not logged twice."""
    model, prep, meta = _bundle(spark, root, bundle)
    utc(spark)
    lines = logs.upload_lines(spark, root)
    records = up.validated_records(lines).cache()
    result = scored_uploads(records, model, prep, meta["version"], threshold).cache()
    target = out_root or state_path(spark, "uploads", root=root)
    up.headers(lines).select("upload_id", F.filter(F.array(*[F.when(F.col(f"_pos_{f}") == 0, F.lit(f))
                                                              for f in up.SCORING_FIELDS]),
                                                     lambda x: x.isNotNull()).alias("missing_columns")).write.mode(
        "overwrite").parquet(f"{target}/missing_columns")
    records.where("NOT valid").select("upload_id", "line_no", "reasons").write.mode("overwrite").parquet(
        f"{target}/quarantine")
    valid = records.where("valid").join(result.where("status = 'valid'"), ["upload_id", "line_no"])
    # The export keeps one folder per upload, each line keyed by its line number.
    export_scores(valid, "line_no", ("upload_id",)).write.mode("overwrite").option(
        "header", True).partitionBy("upload_id").csv(f"{target}/export")
    log_target = log_root or state_path(spark, "service_logs", root=root)
    logged = upload_log_rows(result, meta["version"], threshold)
    append_new_rows(logged, f"{log_target}/prediction_log", ["id"])
    append_new_rows(batch_log_rows(logged), f"{log_target}/batch_log", ["id"])
    return result


def upload_log_rows(result: DataFrame, version: str, threshold: float) -> DataFrame:
    """Prediction-log rows of the scored upload lines; an upload is a batch and its lines name no customer."""
    scored = result.where("status = 'valid'").withColumns(
        {"threshold_used": F.lit(float(threshold)), "model_version": F.lit(version)})
    return prediction_log_rows(scored, F.col("upload_id"), F.col("line_no"), F.lit(None),
                               dt.datetime.now(dt.timezone.utc))


# --- segmentation ------------------------------------------------------------

def _points(spark, root):
    utc(spark)
    df = cs.customers(spark, root)
    points, _ = sg.standardize(df)
    return tr.in_few_tasks(tr.compact(points))


def _sweep(points: DataFrame, ks, starts: int = 10):
    """k-means and the silhouette for each k."""
    def judged(k: int, model, cost: float, data: DataFrame):
        labelled = model.transform(data).withColumnRenamed("_cluster", "segment")
        sil = sg.silhouette(labelled, sg.SEGMENT_COLUMNS).where("segment = -1").first()["silhouette"]
        return (k, float(cost), float(sil)), (model, labelled)

    fitted = sg.kmeans_by_k(points, sg.SEGMENT_COLUMNS, list(ks), starts)
    results = tr.in_parallel([lambda k=k, f=f: judged(k, *f) for k, f in fitted.items()])
    rows = [r for r, _ in results]
    models = {r[0]: m for r, m in results}
    best = max(rows, key=lambda r: (r[2], -r[0]))[0]
    return rows, best, models


def sweep_k(spark: SparkSession, root: str, max_k: int = 10) -> DataFrame:
    rows, best, _ = _sweep(_points(spark, root), range(2, max_k + 1))
    return spark.createDataFrame([(k, c, s, k == best) for k, c, s in rows],
                                 "k int, inertia double, silhouette double, best boolean")


def segment_customers(spark: SparkSession, root: str, max_k: int = 8, out_root: str | None = None) -> DataFrame:
    """k-means segments with k chosen by silhouette; writes the sweep, profiles, recommendations and model."""
    points = _points(spark, root)
    rows, best, models = _sweep(points, range(2, max_k + 1))
    model, labelled = models[best]
    centers = model.clusterCenters()
    bal = sg.SEGMENT_COLUMNS.index("Balance")
    order = sorted(range(best), key=lambda c: (centers[c][bal], c))
    renumber = F.lit(None).cast("int")
    for new, old in enumerate(order):
        renumber = F.when(F.col("segment") == old, F.lit(new)).otherwise(renumber)
    dist = F.lit(0.0)
    for old in range(best):
        d = F.sqrt(sum(((F.col(c) - F.lit(float(centers[old][i]))) ** 2 for i, c in enumerate(sg.SEGMENT_COLUMNS)),
                       F.lit(0.0)))
        dist = F.when(F.col("segment") == old, d).otherwise(dist)
    out = labelled.select("CustomerId", renumber.alias("segment"), dist.alias("distance"))
    target = out_root or state_path(spark, "segments", root=root)
    spark.createDataFrame([(k, c, s, k == best) for k, c, s in rows],
                          "k int, inertia double, silhouette double, best boolean").write.mode("overwrite").parquet(
        f"{target}/sweep")
    raw = cs.customers(spark, root, tidy=True).join(out, "CustomerId")
    profiles = sg.segment_profiles(raw)
    profiles.write.mode("overwrite").parquet(f"{target}/profiles")
    sg.segment_actions(profiles).write.mode("overwrite").parquet(f"{target}/actions")
    model.write().overwrite().save(f"{target}/model")
    return out


#: What to offer a customer, by the field that drives the risk most.
DRIVER_OFFERS = {"Age": "age_offer", "Balance": "balance_offer", "NumOfProducts": "cross_sell", "Geography": "regional_campaign",
                 "IsActiveMember": "engagement"}
OTHER_OFFER = "personal_offer"


def retention_worklist(spark: SparkSession, root: str, bundle: str | None = None, threshold: float = 0.7, background: int = 100,
                       seed: int = 42) -> DataFrame:
    """Customers whom the saved model expects to leave and who haven't left yet, with the exact Shapley attribution of each scoring
    field, the field that drives the risk and the action it calls for. The background is that of ``explain_churn_model``."""
    from retention.operators.coalitions import exact_shapley
    from retention.operators.explore import sample_n
    model, prep, _ = _bundle(spark, root, bundle)
    utc(spark)
    prepared = prep.transform(cs.customers(spark, root, columns=[*tr.MATRIX_FEATURES, "Exited"]))
    usual = [row.asDict() for row in tr.probability(model, tr.assemble(sample_n(prepared, background, seed))).collect()]
    base = math.fsum(row["probability"] for row in usual) / len(usual) if usual else 0.0
    scored = tr.probability(model, tr.assemble(prepared))
    staying = F.coalesce(F.col("Exited") != 1, F.lit(True))
    listed = tr.compact(scored.where((F.col("probability") >= threshold) & staying).select("CustomerId", "probability", *tr.MODEL_FEATURES))
    if not usual:
        usual = [dict.fromkeys(tr.MODEL_FEATURES, 0.0)]
    # A feature is named after its field: Balance_scaled, Geography_Spain.
    field = F.element_at(F.split("feature", "_"), 1)
    fields = exact_shapley(model, listed, usual, tr.MODEL_FEATURES).groupBy("CustomerId", field.alias("field")).agg(
        F.sum("attribution").alias("attribution"))
    drivers = fields.groupBy("CustomerId").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("field", "attribution")))).alias("attributions"),
        F.min(F.struct((-F.col("attribution")).alias("_less"), "field"))["field"].alias("driver"))
    offers = F.create_map(*[F.lit(part) for pair in DRIVER_OFFERS.items() for part in pair])
    return listed.join(drivers, "CustomerId").select(
        "CustomerId", F.col("probability").alias("churn_probability"), F.lit(base).alias("base_value"), "attributions", "driver",
        F.coalesce(F.try_element_at(offers, "driver"), F.lit(OTHER_OFFER)).alias("action"))


def explain_churn_model(spark: SparkSession, root: str, bundle: str | None = None, sample: int = 1000,
                        background: int = 100, seed: int = 42, out_root: str | None = None) -> DataFrame:
    """Exact Shapley attributions of the saved model's churn probability for a seeded customer sample,
    against a seeded background; writes global importance, group fairness and recommendations."""
    from retention.operators import evaluation as ev
    from retention.operators import explain as xp
    from retention.operators.coalitions import exact_shapley
    from retention.operators.explore import sample_n
    model, prep, meta = _bundle(spark, root, bundle)
    utc(spark)
    people = cs.customers(spark, root)
    prepared = prep.transform(people)
    rows = sample_n(prepared, sample, seed)
    # The background is drawn with the same seed (the first ``background`` customers of the same order).
    bg_rows = [r.asDict() for r in sample_n(prepared, background, seed).collect()]

    attributions = exact_shapley(model, rows, bg_rows, tr.MODEL_FEATURES)
    target = out_root or state_path(spark, "explanations", root=root)
    attributions.write.mode("overwrite").parquet(f"{target}/attributions")
    attributions = spark.read.parquet(f"{target}/attributions")
    importance = xp.global_importance(attributions)
    importance.write.mode("overwrite").parquet(f"{target}/global_importance")
    xp.driver_actions(attributions).write.mode("overwrite").parquet(f"{target}/recommendations")
    scored = tr.probability(model, tr.assemble(prep.transform(people, keep=["CustomerId"])))
    raw = people.select("CustomerId", "Gender", "Geography", "Age")
    labelled = scored.select("CustomerId", "Exited", F.col("probability").alias("churn_probability")).join(
        raw, "CustomerId")
    ev.group_fairness(labelled.where(F.col("Exited").isNotNull())).write.mode("overwrite").parquet(f"{target}/fairness")
    return attributions
