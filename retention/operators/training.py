"""Model-ready customers, stratified splits and churn classifiers.

``CleaningModel`` holds the fitted fill values, means and deviations, so
training, batch scoring and stream scoring apply the same preparation. Every
statistic is a distributed aggregate; only the handful of numbers return.
"""

from __future__ import annotations

import json
import math
import os
import threading
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.functions.ranks import cumulative, melt, quantile_columns
from retention.operators.evaluation import auc_by
from retention.session import checkpoint_root

SCALED = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]
MODEL_FEATURES = [f"{c}_scaled" for c in SCALED] + ["Geography_Germany", "Geography_Spain", "Gender_Male",
                                                    "HasCrCard", "IsActiveMember"]
VALID_GEOGRAPHY = ["France", "Germany", "Spain"]
VALID_GENDER = ["Male", "Female"]


def tidy_valid(c: str, allowed: list[str]) -> Column:
    v = F.initcap(F.trim(F.col(c)))
    return F.when(v.isin(*allowed), v)


@dataclass
class CleaningModel:
    """Fitted preparation: group and global medians, modes, means and population deviations."""
    geo_medians: dict = field(default_factory=dict)
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "CleaningModel":
        return CleaningModel(**json.loads(text))

    def filled(self, df: DataFrame) -> DataFrame:
        geo = tidy_valid("Geography", VALID_GEOGRAPHY)
        gen = tidy_valid("Gender", VALID_GENDER)
        out = df.withColumns({"Geography": geo, "Gender": gen})
        fills = {}
        for c in ("CreditScore", "EstimatedSalary"):
            by_geo = F.lit(None).cast("double")
            for g, m in self.geo_medians.get(c, {}).items():
                if m is not None:
                    by_geo = F.when(F.col("Geography") == g, F.lit(m)).otherwise(by_geo)
            fills[c] = F.coalesce(F.col(c).cast("double"), by_geo, F.lit(self.medians[c]).cast("double"))
        fills["Balance"] = F.coalesce(F.col("Balance").cast("double"), F.lit(0.0))
        fills["IsActiveMember"] = F.coalesce(F.col("IsActiveMember"), F.lit(0)).cast("bigint")
        for c in ("Age", "Tenure", "NumOfProducts"):
            fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double"))
        fills["HasCrCard"] = F.coalesce(F.col("HasCrCard"), F.lit(self.modes["HasCrCard"])).cast("bigint")
        filled = out.withColumns(fills)
        return filled.withColumns({
            "Geography": F.coalesce(F.col("Geography"), F.lit(self.modes["Geography"])),
            "Gender": F.coalesce(F.col("Gender"), F.lit(self.modes["Gender"])),
        })

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        f = self.filled(df)
        scaled = [
            (F.lit(0.0) if not self.stds[c] else (F.col(c) - F.lit(self.means[c])) / F.lit(self.stds[c])).alias(
                f"{c}_scaled") for c in SCALED]
        return f.select(
            *(keep or ["CustomerId"]), *scaled,
            (F.col("Geography") == "Germany").cast("bigint").alias("Geography_Germany"),
            (F.col("Geography") == "Spain").cast("bigint").alias("Geography_Spain"),
            (F.col("Gender") == "Male").cast("bigint").alias("Gender_Male"),
            "HasCrCard", "IsActiveMember", *([] if "Exited" not in df.columns else ["Exited"]))


MATRIX_FEATURES = ["CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard",
                   "IsActiveMember", "EstimatedSalary"]


def category_codes(filled: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The distinct values of each column in alphabetical order; a value's place is its code."""
    found = filled.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(found[c]) for c in columns}


def encoded(filled: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
    """Replace categories by their codes. A value without a code becomes null."""
    code = lambda c: F.array_position(F.array(*[F.lit(v) for v in codes[c]]).cast("array<string>"), F.col(c)).cast("int") - 1
    return filled.withColumns({c: F.nullif(code(c), F.lit(-1)) for c in codes})


def _modes(df: DataFrame, fits: int, defaults: dict) -> list[dict]:
    """Per fit, the most frequent value of each column, the smallest on ties; its default if a column has no value. One scan counts
    them all."""
    columns = list(defaults)
    counts = df.groupingSets([[F.col("_fit"), F.col(c)] for c in columns], "_fit", *columns).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set"))
    counts = counts.withColumn("_fit", F.explode("_fit")).groupBy("_fit", "_set", *columns).agg(F.sum("_n").alias("_n"))
    known = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    tops = counts.where(known).groupBy("_fit", "_set").agg(F.min(F.struct((-F.col("_n")).alias("_less"), *columns)).alias("top")).collect()
    found = [dict(defaults) for _ in range(fits)]
    for row in tops:
        found[row["_fit"]].update({c: row["top"][c] for c in columns if row["top"][c] is not None})
    return found


MEDIAN_COLUMNS = ["CreditScore", "EstimatedSalary", "Age", "Tenure", "NumOfProducts"]
MEDIANS_BY_GEOGRAPHY = ["CreditScore", "EstimatedSalary"]


def _medians(df: DataFrame, fits: int) -> list[tuple[dict, dict]]:
    """Per fit, exact medians of all its rows and, for some columns, of each country, all found in one pass."""
    everywhere = F.lit("")
    by_country = F.col("column").isin(*MEDIANS_BY_GEOGRAPHY) & F.col("Geography").isNotNull()
    places = F.when(by_country, F.array(everywhere, "Geography")).otherwise(F.array(everywhere))
    values = melt(df, ["_fit", "Geography"], MEDIAN_COLUMNS).select("_fit", "column", "value", F.explode(places).alias("place"))
    found = [(dict.fromkeys(MEDIAN_COLUMNS), {c: {} for c in MEDIANS_BY_GEOGRAPHY}) for _ in range(fits)]
    for row in quantile_columns(values, ["column", "place"], "value", {"m": 0.5}, shared="_fit").collect():
        whole, countries = found[row["_fit"]]
        if row["place"]:
            countries[row["column"]][row["place"]] = row["m"]
        else:
            whole[row["column"]] = row["m"]
    return found


def _fit_cleanings(df: DataFrame, parts: list[DataFrame]) -> list[CleaningModel]:
    """Fit a preparation on each of ``parts``. ``df`` holds the rows of all of them, each with the places of its parts in ``_fit``."""
    base = df.withColumns({"Geography": tidy_valid("Geography", VALID_GEOGRAPHY),
                           "Gender": tidy_valid("Gender", VALID_GENDER)})
    medians, modes = in_parallel([
        lambda: _medians(base, len(parts)),
        lambda: _modes(base, len(parts), {"Geography": "Unknown", "Gender": "Unknown", "HasCrCard": 0})])

    def scaled(part: DataFrame, whole: dict, countries: dict, mode: dict) -> CleaningModel:
        model = CleaningModel(geo_medians=countries, medians=whole, modes=mode)
        stats = model.filled(part).agg(*[F.avg(c).alias(f"m_{c}") for c in SCALED],
                                       *[F.stddev_pop(c).alias(f"s_{c}") for c in SCALED]).first()
        model.means = {c: stats[f"m_{c}"] for c in SCALED}
        model.stds = {c: stats[f"s_{c}"] for c in SCALED}
        return model

    return in_parallel([lambda p=p, m=m, o=o: scaled(p, *m, o) for p, m, o in zip(parts, medians, modes)])


def fit_cleaning(df: DataFrame) -> CleaningModel:
    """Fit the preparation on labelled customers (one row each)."""
    return _fit_cleanings(df.withColumn("_fit", F.array(F.lit(0))), [df])[0]


def fit_fold_cleanings(with_folds: DataFrame, folds: int) -> list[CleaningModel]:
    """A preparation for each fold, fitted on the customers of all other folds. The folds share the passes over the table."""
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda k: k != F.col("fold"))
    return _fit_cleanings(with_folds.withColumn("_fit", others), [with_folds.where(F.col("fold") != k) for k in range(folds)])


def labelled_customers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("CustomerId").isNotNull() & F.col("Exited").isNotNull())


# --- splits -----------------------------------------------------------------

def class_ranks(df: DataFrame, seed: int = 42, label: str = "Exited", key: str = "CustomerId") -> DataFrame:
    """Rank (1..n_c) of each row within its class by a seeded hash of the key, plus n_c.

    Uses the bucketed prefix sums, so a class holding most rows is still ranked in parallel. Hashes spread evenly over 64 bits,
    so 128 equal ranges need no look at the rows."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)).cast("double")).withColumn("_one", F.lit(1))
    ranked = cumulative(hashed, [label], "_h", ["_one"], ranges=F.floor(F.col("_h") / F.lit(2.0 ** 57)))
    return ranked.withColumnRenamed("cum__one", "_rank").withColumnRenamed("total__one", "_class_n").drop(
        "_h", "_one")


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "Exited") -> DataFrame:
    """Adds ``part``: exactly round-half-up(test_size * n_c) rows of each class go to 'test'."""
    ranked = class_ranks(df, seed, label)
    quota = F.floor(F.col("_class_n") * F.lit(test_size) + F.lit(0.5))
    return ranked.withColumn("part", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop(
        "_rank", "_class_n")


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 42, label: str = "Exited") -> DataFrame:
    """Adds ``fold`` (0..folds-1): class counts per fold differ by at most one."""
    ranked = class_ranks(df, seed, label)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_rank", "_class_n")


def class_weights(df: DataFrame, label: str = "Exited") -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    rows = counts.collect()
    n = sum(r["customers"] for r in rows)
    neg = sum(r["customers"] for r in rows if r[label] == 0)
    pos = sum(r["customers"] for r in rows if r[label] == 1)
    spw = neg / pos if pos else None
    return counts.select(label, "customers", (F.lit(float(n)) / (F.lit(2.0) * F.col("customers"))).alias("weight"),
                         F.lit(spw).cast("double").alias("scale_pos_weight"))


def with_balanced_weight(df: DataFrame, label: str = "Exited", column: str = "_w") -> DataFrame:
    rows = df.groupBy(label).count().collect()
    n = sum(r["count"] for r in rows)
    w = F.lit(None).cast("double")
    for r in rows:
        w = F.when(F.col(label) == r[label], F.lit(n / (2.0 * r["count"]))).otherwise(w)
    return df.withColumn(column, w)


def with_positive_weight(df: DataFrame, label: str = "Exited", column: str = "_w") -> DataFrame:
    rows = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    spw = rows.get(0, 0) / rows[1] if rows.get(1) else 1.0
    return df.withColumn(column, F.when(F.col(label) == 1, F.lit(float(spw))).otherwise(F.lit(1.0)))


# --- models -----------------------------------------------------------------

def assemble(df: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    out = VectorAssembler(inputCols=features, outputCol="features").transform(cast)
    return out.withColumn("label", F.col("Exited").cast("double")) if "Exited" in df.columns else out


def compact(df: DataFrame) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back into memory.

    Tree fits run a stage per level, and every stage ships the plan behind its input. The stored table has few partitions
    and only a scan behind it, so a stage costs little more than its work. Its rows are sorted by customer, as the random draws
    of a fit depend on their order."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"training-{uuid.uuid4().hex}")
    df.repartition("CustomerId").sortWithinPartitions("CustomerId").write.parquet(path)
    return spark.read.parquet(path).cache()


#: Fits that run side by side, and the memory for tree statistics of each of their tasks.
PARALLEL_FITS = 8
TREE_MEMORY_MB = 16
_FIT_GATE = threading.BoundedSemaphore(PARALLEL_FITS)
#: Rows worth a task of their own in a fit that runs many short stages.
ROWS_PER_TASK = 50_000


def in_few_tasks(df: DataFrame) -> DataFrame:
    """The same rows in no more partitions than their number is worth.

    Trees and clusters are fitted in hundreds of short stages. Each task of a tree fit also sends statistics of every open node, however
    few rows it has."""
    return df.coalesce(max(1, math.ceil(df.count() / ROWS_PER_TASK)))


def fit_model(kind: str, prepared: DataFrame, seed: int = 42, **params):
    """Fit 'logistic', 'forest' or 'boosted' on an assembled, prepared table."""
    with _FIT_GATE:
        return _fit(kind, prepared, seed, **params)


def _fit(kind: str, prepared: DataFrame, seed: int, **params):
    if kind == "logistic":
        data = with_balanced_weight(prepared)
        n = data.count()
        est = LogisticRegression(featuresCol="features", labelCol="label", weightCol="_w", regParam=1.0 / n,
                                 elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-9)
    elif kind == "forest":
        data = in_few_tasks(with_balanced_weight(prepared))
        # Deep trees take many passes; with stored node ids no pass walks a row down from the root again.
        est = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="_w", seed=seed,
                                     numTrees=params.get("num_trees", 100), maxDepth=params.get("max_depth", 10),
                                     minInstancesPerNode=params.get("min_leaf", 1), maxMemoryInMB=TREE_MEMORY_MB,
                                     cacheNodeIds=True)
    elif kind == "boosted":
        data = in_few_tasks(with_positive_weight(prepared))
        est = GBTClassifier(featuresCol="features", labelCol="label", weightCol="_w", seed=seed,
                            maxIter=params.get("num_trees", 100), maxDepth=params.get("max_depth", 6),
                            stepSize=params.get("learning_rate", 0.1),
                            subsamplingRate=params.get("row_sample", 1.0),
                            featureSubsetStrategy=str(params.get("column_sample", "all")), maxMemoryInMB=TREE_MEMORY_MB)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return est.fit(data)


def probability(model, prepared: DataFrame) -> DataFrame:
    return model.transform(prepared).withColumn("probability", vector_to_array(F.col("probability"))[1])


def importances(model, features: list[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    vals = model.featureImportances.toArray()
    total = float(vals.sum()) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, vals)]


def in_parallel(tasks, threads: int = 8):
    """Run independent Spark jobs from several threads so their tasks overlap (like CrossValidator's
    ``parallelism``); results come back in task order."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class Fold:
    index: int
    customers: int
    train: DataFrame
    test: DataFrame
    prep: CleaningModel


def prepared_folds(df: DataFrame, folds: int = 5, seed: int = 42) -> list[Fold]:
    """Stratified folds, each with its preparation fitted on the other folds only (cached, reusable)."""
    with_folds = compact(stratified_folds(df, folds, seed))
    preps = fit_fold_cleanings(with_folds, folds)

    def one(k: int) -> Fold:
        fit_part, held, prep = with_folds.where(F.col("fold") != k), with_folds.where(F.col("fold") == k), preps[k]
        train = assemble(prep.transform(fit_part)).cache()
        test = assemble(prep.transform(held)).cache()
        return Fold(k, test.count(), train, test, prep)

    return in_parallel([lambda k=k: one(k) for k in range(folds)])


def fold_models(folds: list[Fold], kind: str, seed: int = 42, **params) -> list:
    """One model per fold, fitted on the other folds."""
    return in_parallel([lambda f=f: fit_model(kind, f.train, seed, **params) for f in folds])


def held_out_scores(folds: list[Fold], models: list) -> DataFrame:
    """``Exited``, ``churn_probability`` and ``fold`` of every customer, scored by its fold's model, which has not seen it.

    The scores are stored. A plan that still held the models would ship them with each of its stages and run them again, and a deep
    forest has about a million nodes."""
    spark = folds[0].test.sparkSession
    path = os.path.join(checkpoint_root(spark), f"scores-{uuid.uuid4().hex}")

    def store(fold: Fold, model) -> None:
        probability(model, fold.test).select("Exited", F.col("probability").alias("churn_probability")).write.parquet(
            f"{path}/fold={fold.index}")

    in_parallel([lambda f=f, m=m: store(f, m) for f, m in zip(folds, models)])
    return spark.read.parquet(path)


def held_out_aucs(folds: list[Fold], models: list) -> list[tuple[int, int, float]]:
    """Fold, customers and AUC of each fold's model on the customers that it has not seen."""
    aucs = {row["fold"]: row["auc"] for row in auc_by(held_out_scores(folds, models), ["fold"]).collect()}
    return [(fold.index, fold.customers, aucs.get(fold.index)) for fold in folds]


def fold_aucs(folds: list[Fold], kind: str, seed: int = 42, **params) -> list[tuple[int, int, float]]:
    return held_out_aucs(folds, fold_models(folds, kind, seed, **params))


def cross_validated_auc(df: DataFrame, kind: str = "logistic", folds: int = 5, seed: int = 42, **params):
    """AUC per stratified fold with preparation fitted inside each fold. Returns [(fold, customers, auc)]."""
    return fold_aucs(prepared_folds(df, folds, seed), kind, seed, **params)


# --- bundle -----------------------------------------------------------------

MODEL_CLASSES = {"logistic": "LogisticRegressionModel", "forest": "RandomForestClassificationModel",
                 "boosted": "GBTClassificationModel"}


def save_bundle(spark, path: str, kind: str, model, prep: CleaningModel, version: str, metrics: dict) -> None:
    """Model, preparation, feature order, version and metrics together in one folder."""
    model.write().overwrite().save(os.path.join(path, "model"))
    meta = {"kind": kind, "version": version, "features": MODEL_FEATURES, "metrics": metrics,
            "preparation": prep.to_json()}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "meta"))


def load_bundle(spark, path: str):
    from pyspark.ml import classification as C
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    model = getattr(C, MODEL_CLASSES[meta["kind"]]).load(os.path.join(path, "model"))
    return model, CleaningModel.from_json(meta["preparation"]), meta


def score_with_bundle(model, prep: CleaningModel, version: str, df: DataFrame, keep: list[str],
                      threshold: float = 0.7) -> DataFrame:
    """Class-1 probability, decision at ``threshold``, risk level and confidence; a projection, no shuffle."""
    from retention.functions.exprs import confidence, risk_level
    prepared = assemble(prep.transform(df, keep=keep))
    scored = probability(model, prepared)
    p = F.col("probability")
    return scored.select(*keep, p.alias("churn_probability"), (p >= F.lit(threshold)).alias("churn_prediction"),
                         risk_level(p).alias("risk_level"), confidence(p).alias("confidence"),
                         F.lit(float(threshold)).alias("threshold_used"), F.lit(version).alias("model_version"))
