"""Time-to-maintenance models on the machine-day feature table, and their evaluation.

Splits and folds come from a seeded hash of each row's key, so they do not depend on how the
data is partitioned. Metrics are one aggregation over the scored rows. Fitted models live in
a model store (a folder of ``PipelineModel``s plus the split, feature names and metrics), so
evaluation, forecasting and reports reload them instead of refitting.

The linear model takes every indicator of a machine, compound, unit or source as an input. Trees try each
input in each node, so with the indicators as inputs their work would grow with days times machines. They
split instead on one number that all indicators give: what a day's categories add to the label, as a
linear model of the training rows tells it.
"""

from __future__ import annotations

import json
import os
import random
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.operators.windows import running_sums
from presswear.plans.features import INDICATORS, indicator_names
from presswear.sources import storage

LABEL = "days_to_maintenance"
KEYS = ["equipment", "prod_date"]
SEED = 42
TEST_SHARE = 0.2
MODEL_NAMES = ["linear", "tree", "forest", "boosted"]
# bumped whenever the layout of a model store changes
STORE_FORMAT = 7
NUMBERS = "numbers"
EFFECT = "category_effect"
# with more indicators than this, least squares are found step by step: the exact way needs their square in memory
EXACT_INDICATORS = 1000


def regressors(seed: int = SEED) -> dict:
    """The four regressors compared for days to maintenance, with the plant's settings."""
    return {
        "linear": LinearRegression(featuresCol="features", labelCol=LABEL, solver="auto"),
        "tree": DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=6, minInstancesPerNode=10,
                                      seed=seed),
        "forest": RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=100, maxDepth=8,
                                        minInstancesPerNode=10, featureSubsetStrategy="all", seed=seed),
        "boosted": GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=100, maxDepth=6, stepSize=0.1,
                                seed=seed),
    }


def hash_fraction(keys: list[str], seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the row key and a seed."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def split_train_test(df: DataFrame, keys: list[str] = KEYS, test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """Add ``split`` = train / test from a seeded hash of the key (independent of partitioning)."""
    return df.withColumn("split", F.when(hash_fraction(keys, seed) < test_share, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(df: DataFrame, k: int = 5, keys: list[str] = KEYS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..k: rows in seeded hash order dealt round-robin, so fold sizes differ by at most one.

    The position in hash order is a blocked prefix count, so no single task sorts all rows.
    """
    h = F.pmod(F.xxhash64(*[F.col(k_) for k_ in keys], F.lit(seed)), F.lit(1 << 40))
    tagged = df.withColumn("__h", h).withColumn("__all", F.lit(1)).withColumn("__one", F.lit(1.0))
    ranked = running_sums(tagged, ["__all"], {"__blk": F.floor(F.col("__h") / F.lit(1 << 30))},
                          [F.col("__h"), *[F.col(k_) for k_ in keys]], {"__one": "__pos"})
    return (ranked.withColumn("fold", (F.pmod(F.col("__pos").cast("long") - 1, F.lit(k)) + 1).cast("int"))
            .drop("__h", "__all", "__one", "__pos"))


def design_matrix(df: DataFrame, feature_cols: list[str], label: str = LABEL) -> DataFrame:
    """Vector ``numbers`` of the numeric features (missing ones as 0) beside the indicators, and a double label."""
    numeric = [c for c in feature_cols if c != INDICATORS]
    filled = df.fillna(0, subset=numeric)
    assembled = VectorAssembler(inputCols=numeric, outputCol=NUMBERS, handleInvalid="keep").transform(filled)
    return assembled.withColumn(label, F.col(label).cast("double"))


def model_inputs(feature_cols: list[str]) -> list[str]:
    """The columns of ``design_matrix`` that models read."""
    return [NUMBERS, *[c for c in feature_cols if c == INDICATORS]]


def category_effects(train: DataFrame) -> list[LinearRegressionModel]:
    """The stage that adds ``category_effect`` for trees to split on; none without indicators."""
    if INDICATORS not in train.columns:
        return []
    return [LinearRegression(featuresCol=INDICATORS, labelCol=LABEL, predictionCol=EFFECT, solver="l-bfgs", regParam=0.01,
                             elasticNetParam=0.0, maxIter=50).fit(train)]


def fit_model(est: Estimator, train: DataFrame, effects: list[LinearRegressionModel]) -> PipelineModel:
    """Fit ``est`` with the stages that make its inputs; ``effects`` are the ``category_effects`` of the same rows."""
    if isinstance(est, LinearRegression):
        if len(indicator_names(train)) > EXACT_INDICATORS:
            est = est.copy({est.solver: "l-bfgs"})
        before, inputs = [], model_inputs(train.columns)
    else:
        before, inputs = effects, [NUMBERS, *[EFFECT for _ in effects]]
    return Pipeline(stages=[*before, VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"), est]).fit(train)


ROWS_PER_PARTITION = 20_000


def right_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition model input to about ``rows_per_partition`` rows per task.

    Iterative learners run several small jobs per iteration, so tiny partitions cost more in
    scheduling than in work; large inputs still spread over many tasks.
    """
    n = df.count()
    return df.repartition(max(1, -(-n // rows_per_partition)))


def regression_metrics(scored: DataFrame, by: list[str], label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """R2, MSE, MAE, RMSE and row count per group of scored rows."""
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__sse"), F.var_pop(F.col(label)).alias("__var"))
    r2 = F.when(F.col("__var") > 0, F.lit(1.0) - F.col("__sse") / (F.col("__var") * F.col("rows")))
    return agg.select(*by, r2.alias("r2"), "mse", "mae", F.sqrt("mse").alias("rmse"), "rows")


def band_confusion(scored: DataFrame, edges: tuple[float, float] = (100, 200)) -> DataFrame:
    """Actual against forecast horizon band of every model, with the share of rows whose bands agree.

    Bands are right-closed: short up to the first edge, medium up to the second, long above it. Each
    model has all nine cells, empty ones with count 0.
    """
    names = ("short", "medium", "long")

    def band(days: str) -> Column:
        return F.when(F.col(days) <= edges[0], names[0]).when(F.col(days) <= edges[1], names[1]).otherwise(names[2])

    counts = scored.groupBy("model", band(LABEL).alias("actual"), band("prediction").alias("predicted")).agg(
        F.count("*").alias("count"))
    hits = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0))
    cells = counts.groupBy("model").agg((hits / F.sum("count")).alias("accuracy"))
    for column in ("actual", "predicted"):
        cells = cells.withColumn(column, F.explode(F.array(*map(F.lit, names))))
    return cells.join(counts, ["model", "actual", "predicted"], "left").select(
        "model", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "accuracy")


def fit_models(train: DataFrame, estimators: dict, parallelism: int = 4) -> dict[str, PipelineModel]:
    """Fit each estimator with its input stages, several at a time."""
    effects = category_effects(train)

    def fit(item):
        name, est = item
        return name, fit_model(est, train, effects)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(fit, estimators.items()))


def score(models: dict[str, PipelineModel], data: DataFrame, keep: list[str]) -> DataFrame:
    """Predictions of every model on ``data``, stacked with a ``model`` column."""
    frames = [m.transform(data).select(F.lit(name).alias("model"), *keep, "prediction") for name, m in models.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- model store ------------------------------------------------------------------------

class ModelStore:
    """Folder holding fitted models, the split, the feature names and the metrics of one training run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return storage.exists(self.spark, os.path.join(self.path, "meta.json"))

    def model(self, name: str) -> PipelineModel:
        return PipelineModel.load(os.path.join(self.path, "models", name))

    def models(self) -> dict[str, PipelineModel]:
        return {n: self.model(n) for n in self.meta()["models"]}

    def meta(self) -> dict:
        return json.loads(storage.read_text(self.spark, os.path.join(self.path, "meta.json")))

    def split(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.path, "split"))

    def metrics(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.path, "metrics"))

    def learned(self, spark: SparkSession) -> dict[str, DataFrame]:
        """What the feature table took from the training data, by name."""
        return {name: spark.read.parquet(os.path.join(self.path, "learned", name)) for name in self.meta()["learned"]}

    def features(self, spark: SparkSession) -> DataFrame:
        """The feature table the models were trained on, as stored with them."""
        return spark.read.parquet(os.path.join(self.path, "features"))


def train_and_store(features: DataFrame, feature_cols: list[str], path: str, seed: int = SEED,
                    learned: dict[str, DataFrame] | None = None) -> ModelStore:
    """Fit the four regressors, store models, split, feature names and metrics under ``path``.

    ``learned`` holds what the feature table took from its data; it is stored too, to prepare new data alike.

    The store is written to a fresh sibling folder and moved into place when complete, so a
    reader never sees half a store.
    """
    spark = features.sparkSession
    data = split_train_test(design_matrix(features, feature_cols), seed=seed)
    data = right_sized(data.select(*KEYS, LABEL, *model_inputs(feature_cols), "split")).persist()
    train = data.where(F.col("split") == "train")
    models = fit_models(train, regressors(seed))
    scored = score(models, data, KEYS + [LABEL, "split"])
    metrics = regression_metrics(scored, ["model", "split"])
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    features.write.parquet(os.path.join(tmp, "features"))
    for name, m in models.items():
        m.write().save(os.path.join(tmp, "models", name))
    data.select(*KEYS, "split").write.parquet(os.path.join(tmp, "split"))
    metrics.write.parquet(os.path.join(tmp, "metrics"))
    data.unpersist()
    for name, values in (learned or {}).items():
        values.write.parquet(os.path.join(tmp, "learned", name))
    meta = {"models": list(models), "features": feature_cols, "label": LABEL, "seed": seed, "learned": list(learned or {})}
    storage.write_text(spark, os.path.join(tmp, "meta.json"), json.dumps(meta))
    storage.publish(spark, tmp, path)  # if another run completed the same store first, this copy stays unused
    return ModelStore(spark, path)


def stored_test_rows(store: ModelStore, features: DataFrame) -> DataFrame:
    """The feature rows of the stored test split, assembled as at training time."""
    spark = features.sparkSession
    meta = store.meta()
    test = store.split(spark).where(F.col("split") == "test").select(*KEYS)
    return design_matrix(features.join(test, KEYS, "left_semi"), meta["features"])


def evaluate_models(test_metrics: DataFrame) -> DataFrame:
    """Rank models on held-out rows by r2 (ties: lower mse, then name), name the best, grade quality."""
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("r2"), F.asc_nulls_last("mse"), "model")
    ranked = test_metrics.select("model", "r2", "mse", "mae", "rmse").withColumn("rank", F.row_number().over(w))
    grade = (F.when(F.col("r2") >= 0.9, F.lit("excellent")).when(F.col("r2") >= 0.7, F.lit("good"))
             .otherwise(F.lit("low")))
    return ranked.withColumn("is_best", F.col("rank") == 1).withColumn("grade", grade)


def feature_importance(models: dict[str, PipelineModel], feature_cols: list[str], spark: SparkSession,
                       k: int = 10) -> DataFrame:
    """Per model, the ``k`` most important features: tree importances or absolute coefficients.

    Trees have one importance for all indicators together.
    """
    rows = []
    for name, pm in models.items():
        m = pm.stages[-1]
        if hasattr(m, "featureImportances"):
            values = m.featureImportances.toArray().tolist()
            numeric = len(values) - any(EFFECT == s.getPredictionCol() for s in pm.stages if isinstance(s, LinearRegressionModel))
            names = [*feature_cols[:numeric], INDICATORS]
        else:
            values = [abs(v) for v in m.coefficients.toArray().tolist()]
            names = feature_cols
        ranked = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))[:k]
        rows += [(name, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def latest_rows(features: DataFrame) -> DataFrame:
    """Each machine's latest feature row by date (an aggregate, no window over the machine)."""
    cols = [c for c in features.columns if c != "equipment"]
    latest = features.groupBy("equipment").agg(F.max_by(F.struct(*cols), F.col("prod_date")).alias("r"))
    return latest.select("equipment", *[F.col(f"r.{c}").alias(c) for c in cols])


def model_forecast(model: PipelineModel, features: DataFrame, feature_cols: list[str], as_of: str) -> DataFrame:
    """Next maintenance date per machine from the model's prediction on its latest row."""
    rows = design_matrix(latest_rows(features), feature_cols)
    pred = model.transform(rows)
    days = F.greatest(F.lit(0), F.bround("prediction", 0).cast("int"))
    return pred.select("equipment", F.col("prod_date").alias("latest_date"), days.alias("predicted_days"),
                       F.date_add(F.lit(as_of).cast("date"), days).alias("due_date"))


def score_days(model: PipelineModel, features: DataFrame, feature_cols: list[str], known: DataFrame) -> DataFrame:
    """Forecast and due date of every machine and day; ``known`` has the machines that the model was trained on."""
    days = F.greatest(F.lit(0), F.bround("prediction", 0).cast("int"))
    return (model.transform(design_matrix(features, feature_cols))
            .join(known.select("equipment", F.lit(True).alias("known")).distinct(), "equipment", "left")
            .select("equipment", "prod_date", days.alias("predicted_days"), F.date_add("prod_date", days).alias("due_date"),
                    F.coalesce("known", F.lit(False)).alias("known_machine")))


def sample_predictions(scored: DataFrame, n: int = 10, seed: int = SEED) -> DataFrame:
    """``n`` scored test rows picked by a seeded hash order: the same rows on every run."""
    picked = scored.orderBy(hash_fraction(KEYS, seed), *KEYS).limit(n)
    return picked.select("equipment", "prod_date", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"),
                         F.abs(F.col(LABEL) - F.col("prediction")).alias("abs_error"))


def residuals(scored: DataFrame) -> DataFrame:
    """Actual minus predicted per model and test row."""
    return scored.select("model", "equipment", "prod_date", F.col("prediction").alias("predicted"),
                         (F.col(LABEL) - F.col("prediction")).alias("residual"))


# --- cross-validation and tuning -------------------------------------------------------

def cross_validate(estimators: dict, data: DataFrame, k: int = 5, parallelism: int = 4) -> DataFrame:
    """Per model and fold: fit on the other folds, score the fold; fold 0 holds the means."""
    spark = data.sparkSession
    folded = right_sized(assign_folds(data, k)).persist()
    effects = {f: category_effects(folded.where(F.col("fold") != f)) for f in range(1, k + 1)}

    def run(item):
        (name, est), fold = item
        model = fit_model(est, folded.where(F.col("fold") != fold), effects[fold])
        m = regression_metrics(model.transform(folded.where(F.col("fold") == fold)).withColumn("model", F.lit(name)),
                               ["model"]).first()
        return name, fold, m["mse"], m["r2"], m["rows"]

    tasks = [(item, f) for item in estimators.items() for f in range(1, k + 1)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    folded.unpersist()
    df = spark.createDataFrame(results, "model string, fold int, mse double, r2 double, rows bigint")
    means = df.groupBy("model").agg(F.lit(0).alias("fold"), F.avg("mse").alias("mse"), F.avg("r2").alias("r2"),
                                    F.sum("rows").alias("rows"))
    return df.unionByName(means)


TUNING_GRID = {
    "tree": [{"maxDepth": d, "minInstancesPerNode": m} for d in (4, 6, 8) for m in (5, 10)],
    "forest": [{"numTrees": t, "maxDepth": d} for t in (50, 100) for d in (6, 8)],
    "boosted": [{"maxIter": r, "stepSize": s} for r in (50, 100) for s in (0.05, 0.1)],
}


def random_draws(model: str, n: int, seed: int) -> list[dict]:
    """``n`` distinct seeded draws from the ranges spanned by the grid."""
    rng = random.Random(f"{model}-{seed}")
    draws, seen = [], set()
    for _ in range(n * 50):
        if model == "tree":
            p = {"maxDepth": rng.randint(4, 8), "minInstancesPerNode": rng.randint(5, 10)}
        elif model == "forest":
            p = {"numTrees": rng.randint(50, 100), "maxDepth": rng.randint(6, 8)}
        else:
            p = {"maxIter": rng.randint(50, 100), "stepSize": round(rng.uniform(0.05, 0.1), 4)}
        key = params_text(p)
        if key not in seen:
            seen.add(key)
            draws.append(p)
        if len(draws) == n:
            break
    return draws


def params_text(p: dict) -> str:
    return ",".join(f"{k}={p[k]}" for k in sorted(p))


def base_estimator(model: str, seed: int = SEED):
    return regressors(seed)[model]


def tune(data: DataFrame, k: int = 5, draws: int = 20, seed: int = SEED, parallelism: int = 8,
         model_names: tuple[str, ...] = ("tree", "forest", "boosted"),
         searches: tuple[str, ...] = ("grid", "random")) -> DataFrame:
    """Grid and seeded random search by mean k-fold MSE for tree, forest and boosted models."""
    spark = data.sparkSession
    folded = right_sized(assign_folds(data, k, seed=seed)).persist()
    effects = {f: category_effects(folded.where(F.col("fold") != f)) for f in range(1, k + 1)}
    trials = []
    for model in model_names:
        if "grid" in searches:
            trials += [(model, "grid", p) for p in TUNING_GRID[model]]
        if "random" in searches:
            trials += [(model, "random", p) for p in random_draws(model, draws, seed)]

    def run(item):
        (model, search, p), fold = item
        est = base_estimator(model, seed).copy().setParams(**p)
        fitted = fit_model(est, folded.where(F.col("fold") != fold), effects[fold])
        mse = regression_metrics(fitted.transform(folded.where(F.col("fold") == fold)).withColumn("m", F.lit(1)),
                                 ["m"]).first()["mse"]
        return model, search, params_text(p), fold, mse

    tasks = [(t, f) for t in trials for f in range(1, k + 1)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    folded.unpersist()
    df = spark.createDataFrame(results, "model string, search string, params string, fold int, mse double")
    from pyspark.sql import Window
    agg = df.groupBy("model", "search", "params").agg(F.avg("mse").alias("mean_mse"))
    w = Window.partitionBy("model", "search").orderBy("mean_mse", "params")
    return agg.withColumn("rank", F.row_number().over(w))


def tuning_surface(trials: DataFrame) -> DataFrame:
    """Mean CV score over (trees, depth) of the forest grid, with the best pair marked."""
    from pyspark.sql import Window
    g = trials.where((F.col("model") == "forest") & (F.col("search") == "grid"))
    parsed = g.select(F.regexp_extract("params", r"numTrees=(\d+)", 1).cast("int").alias("trees"),
                      F.regexp_extract("params", r"maxDepth=(\d+)", 1).cast("int").alias("depth"), "params", "mean_mse")
    best = parsed.orderBy("mean_mse", "params").limit(1).select(F.col("trees").alias("bt"), F.col("depth").alias("bd"))
    surf = parsed.groupBy("trees", "depth").agg(F.avg("mean_mse").alias("mean_mse"))
    return (surf.crossJoin(F.broadcast(best))
            .select("trees", "depth", "mean_mse", ((F.col("trees") == F.col("bt")) & (F.col("depth") == F.col("bd")))
                    .alias("is_best")))
