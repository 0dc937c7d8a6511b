"""Classifier presets as Spark ML pipelines that score raw dataset rows.

A fitted model is one ``PipelineModel``: a ``SQLTransformer`` that turns dataset columns
into filled and scaled features (train medians, means and population stds baked in as
literals), a ``VectorAssembler`` and the MLlib classifier.  Saving it saves the whole
preprocessing with it, so a reloaded model scores raw rows identically.

Logistic regression minimises the C-form objective 0.5·|w|² + C·Σ sᵢ·loss by Newton's method
and becomes an MLlib model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from orderlens.ml import logistic
from orderlens.ml.prepare import FeatureSpec

SEED = 42
MAX_DEPTH = 30
# Tree learners: cache each row's node id between levels and let one pass split more nodes;
# neither changes the fitted trees.
TREE_PASS_MEMORY_MB = 512

LOGISTIC = ("logistic", "selected_logistic")

# Parameters of each preset.
PRESETS: dict[str, dict] = {
    "logistic": {"C": 1.0, "class_weight": "balanced"},
    "selected_logistic": {"k": 30, "C": 1.0},
    "random_forest": {"n_estimators": 200, "max_depth": 15, "min_samples_leaf": 5},
    "boosted_trees": {"n_estimators": 300, "max_depth": 6, "learning_rate": 0.1, "subsample": 0.8,
                      "colsample": 0.8},
    "deep_boosted_trees": {"n_estimators": 200, "max_depth": 10, "learning_rate": 0.1, "subsample": 0.8,
                           "colsample": 0.8},
    "balanced_forest": {"n_estimators": 100, "max_depth": 15},
}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def prep_sql(spec: FeatureSpec, names: list[str]) -> str:
    """SELECT *, f_0 … f_k FROM __THIS__ with fill and scaling as literal arithmetic."""
    parts = []
    for i, n in enumerate(names):
        x = f"try_cast({spec.sources[n]} AS DOUBLE)"
        x = f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
        m = spec.medians.get(n)
        if m is not None:
            x = f"coalesce({x}, CAST({m!r} AS DOUBLE))"
        std = spec.stds.get(n) or 0.0
        expr = f"(({x}) - CAST({spec.means[n]!r} AS DOUBLE)) / CAST({std!r} AS DOUBLE)" if std > 0 else "0.0D"
        parts.append(f"{expr} AS f_{i}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def preprocessing(spec: FeatureSpec, names: list[str]) -> list:
    cols = [f"f_{i}" for i in range(len(names))]
    return [SQLTransformer(statement=prep_sql(spec, names)),
            VectorAssembler(inputCols=cols, outputCol="features_vec", handleInvalid="keep")]


def classifier(model_name: str, params: dict, n_train: int, weighted: bool):
    """The MLlib estimator of a preset."""
    if model_name in LOGISTIC:
        # MLlib minimises (1/Σs)·Σ sᵢ·loss + λ/2·|w|², so λ = 1/(C·Σs)
        c = float(params.get("C", 1.0))
        kw = dict(featuresCol="features_vec", labelCol="label", regParam=1.0 / (c * n_train), elasticNetParam=0.0,
                  standardization=False, maxIter=int(params.get("max_iter", 2000)), tol=1e-10, fitIntercept=True)
        if weighted:
            # the balanced weights of the train rows sum to the row count, so λ = 1/(C·n)
            kw["weightCol"] = "weight"
        return LogisticRegression(**kw)
    depth = params.get("max_depth", 5)
    depth = MAX_DEPTH if depth in (None, -1) else int(depth)
    if depth > MAX_DEPTH:
        raise ValueError(f"max_depth {depth} is over MLlib's limit of {MAX_DEPTH}")
    if model_name in ("random_forest", "balanced_forest"):
        kw = dict(featuresCol="features_vec", labelCol="label", numTrees=int(params["n_estimators"]), maxDepth=depth,
                  minInstancesPerNode=int(params.get("min_samples_leaf", 1)), featureSubsetStrategy="sqrt", seed=SEED,
                  cacheNodeIds=True, maxMemoryInMB=TREE_PASS_MEMORY_MB)
        if weighted:
            kw["weightCol"] = "weight"
        return RandomForestClassifier(**kw)
    if model_name in ("boosted_trees", "deep_boosted_trees"):
        return GBTClassifier(featuresCol="features_vec", labelCol="label", maxIter=int(params["n_estimators"]),
                             maxDepth=depth, stepSize=float(params.get("learning_rate", 0.1)),
                             subsamplingRate=float(params.get("subsample", 1.0)),
                             featureSubsetStrategy=str(params.get("colsample", "all")), seed=SEED,
                             checkpointInterval=10, cacheNodeIds=True, maxMemoryInMB=TREE_PASS_MEMORY_MB)
    raise ValueError(f"unknown model {model_name}")


def logistic_input(train_rows: DataFrame, stages: list, features: int, weighted: bool) -> DataFrame:
    """Scaled features, label and weight, as the logistic fit takes them."""
    weight = F.col("weight") if weighted else F.lit(1.0)
    return stages[0].transform(train_rows).select(*[f"f_{i}" for i in range(features)], "label", weight.alias("weight"))


def fit_pipeline(train_rows: DataFrame, spec: FeatureSpec, names: list[str], model_name: str, params: dict,
                 weighted: bool, columns: bool = False) -> PipelineModel:
    """Fit preprocessing + classifier on raw train rows (with label and, if weighted, weight).  With ``columns`` the
    train rows hold each feature as a column; the fitted model takes raw rows all the same."""
    stages = preprocessing(spec, names)
    given = preprocessing(spec.over_columns(), names) if columns else stages
    if model_name in LOGISTIC and names and train_rows.select("label").distinct().count() == 2:
        data = logistic_input(train_rows, given, len(names), weighted)
        w, b = logistic.fit_logistic(data, float(params.get("C", 1.0)), int(params.get("max_iter", 2000)))
        return PipelineModel([*stages, logistic.as_model(train_rows.sparkSession, w, b, featuresCol="features_vec", labelCol="label")])
    est = classifier(model_name, params, train_rows.count(), weighted)
    data = train_rows.persist()
    try:
        return PipelineModel([*stages, Pipeline(stages=[*given, est]).fit(data).stages[-1]])
    finally:
        data.unpersist()


def over_columns(model: PipelineModel, spec: FeatureSpec, names: list[str]) -> PipelineModel:
    """A fitted model for rows that hold each feature as a column."""
    return PipelineModel([*preprocessing(spec.over_columns(), names), model.stages[-1]])


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability (double) and predicted class (p > 0.5) per row."""
    out = model.transform(rows)
    p = vector_to_array("probability").getItem(1)
    return out.select(*keep, p.alias("score"), (p > 0.5).cast("int").alias("prediction"))


def coefficients(model: PipelineModel, names: list[str]) -> list[tuple[str, float]]:
    """(feature, coefficient) of a fitted logistic pipeline, then ('(intercept)', b)."""
    lr = model.stages[-1]
    return [(n, float(c)) for n, c in zip(names, lr.coefficients.toArray())] + [("(intercept)", float(lr.intercept))]
