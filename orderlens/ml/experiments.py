"""Training runs: fit a preset on the train split, evaluate on validation and test, record
the run (parameters, ten metrics, artifacts) in a ``runs`` table, and rank runs.

The split is checkpointed to the shared checkpoint folder once and reused by every run,
so repeated fits never recompute the feature build.  It holds each feature as a number: a map
of flags would repeat their names in every row that is sorted, written and cached.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.ml import logistic, metrics as mt, models as md, prepare as pp
from orderlens.operators.caching import cached
from orderlens.operators.moments import column_moments

RUN_METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
RUN_COLUMNS = (["run_name", "model_name", "params"]
               + [f"{s}_{m}" for s in ("val", "test") for m in RUN_METRICS])

# The runs of the experiment grid: (run name, preset, parameters).
GRID: list[tuple[str, str, dict]] = (
    [(f"logistic_C{c}", "logistic", {"C": c, "class_weight": "balanced"}) for c in (0.1, 1.0, 10.0)]
    + [(f"random_forest_{n}_{d}", "random_forest", {"n_estimators": n, "max_depth": d, "min_samples_leaf": 5})
       for n, d in ((100, 10), (200, 15), (300, 20))]
    + [(f"boosted_trees_{n}_{r}", "boosted_trees", {**md.PRESETS["boosted_trees"], "n_estimators": n, "learning_rate": r})
       for n, r in ((200, 0.1), (300, 0.05), (500, 0.1))]
    + [(f"deep_boosted_trees_{n}_{r}", "deep_boosted_trees",
        {**md.PRESETS["deep_boosted_trees"], "n_estimators": n, "learning_rate": r}) for n, r in ((200, 0.1), (300, 0.05))]
    + [(f"selected_logistic_k{k}", "selected_logistic", {"k": k, "C": 1.0}) for k in (20, 30, 50)]
    + [(f"balanced_forest_{n}", "balanced_forest", {"n_estimators": n, "max_depth": 15}) for n in (100, 200)]
)


@dataclass
class TrainingSet:
    spec: pp.FeatureSpec
    prepared: DataFrame      # keys, label, split, train_rank, raw features
    rows: DataFrame          # rows as a saved model takes them, with label, split, class_rank, train_rank, weight
    weights: dict

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        """Let the cache go; rows that are still read come from the checkpoint again."""
        self.prepared.unpersist()

    def weighted(self, split: str) -> DataFrame:
        """Prepared rows of one split with their class weight."""
        return with_weights(self.prepared.where(F.col("split") == split), {k: w for k, (_, w) in self.weights.items()})


def with_weights(rows: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Attach the weight of each row's class."""
    return rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(weights.get(1, 1.0))).otherwise(F.lit(weights.get(0, 1.0))))


def training_set(rows: DataFrame, map_keys: list[str] | None = None) -> TrainingSet:
    """Split, fit the feature spec on train and attach balanced weights.  The split rows are
    checkpointed (reliable checkpoint in the shared folder) to cut the feature lineage."""
    labelled = rows.where(F.col(pp.LABEL).isNotNull())
    spec = pp.feature_spec(labelled, map_keys)
    split = pp.stratified_split(labelled.select(*pp.KEY_COLUMNS, pp.LABEL, *pp.raw_features(labelled, spec))).checkpoint(eager=True)
    fitted, prepared = pp.fit_spec(split, spec.over_columns())
    spec = replace(fitted, sources=spec.sources)
    weights = pp.balanced_weights(prepared)
    whole = with_weights(pp.with_maps(split, rows, spec), {k: w for k, (_, w) in weights.items()})
    return TrainingSet(spec, prepared, whole, weights)


def feature_names_for(ts: TrainingSet, model_name: str, params: dict) -> list[str]:
    if model_name != "selected_logistic":
        return ts.spec.kept
    scaled = pp.scaled_rows(ts.prepared.where(F.col("split") == "train"), ts.spec)
    f = pp.anova_f(scaled, ts.spec.kept)
    return pp.select_top_k(f, ts.spec.kept, int(params.get("k", 30)))


def fit_run(ts: TrainingSet, model_name: str, params: dict) -> tuple[PipelineModel, list[str]]:
    names = feature_names_for(ts, model_name, params)
    weighted = model_name in ("logistic", "balanced_forest")
    return md.fit_pipeline(ts.weighted("train"), ts.spec, names, model_name, params, weighted, columns=True), names


def evaluate_splits(model: PipelineModel, rows: DataFrame) -> tuple[dict[str, dict], DataFrame]:
    """Metrics per value of ``split`` (two aggregations for all splits together); also returns
    the scored rows, persisted, for further artifacts."""
    scored = md.score(model, rows, ["split", "label"]).persist()
    m = {r["split"]: r.asDict() for r in mt.binary_metrics(scored, by=["split"]).collect()}
    auc = {r["split"]: r["auc"] for r in mt.roc_auc(scored, by=["split"]).collect()}
    out = {s: {"accuracy": v["accuracy"], "precision": v["precision"], "recall": v["recall"], "f1": v["f1"],
               "roc_auc": auc.get(s)} for s, v in m.items()}
    return out, scored


def train_and_evaluate(spark: SparkSession, ts: TrainingSet, run_name: str, model_name: str, params: dict,
                       runs_root: str) -> DataFrame:
    """Fit, evaluate on validation and test, save the model, the test ROC points and
    confusion counts under the run, and append the run record; returns that record."""
    model, names = fit_run(ts, model_name, params)
    held_out = ts.prepared.where(F.col("split").isin("validation", "test"))
    metrics, scored = evaluate_splits(md.over_columns(model, ts.spec, names), held_out)
    empty = {m: None for m in RUN_METRICS}
    vm, tm = metrics.get("validation", empty), metrics.get("test", empty)
    art = f"{runs_root}/artifacts/{run_name}"
    model.write().overwrite().save(f"{art}/model")
    spark.createDataFrame([(n,) for n in names], "feature string").coalesce(1).write.mode("overwrite").parquet(
        f"{art}/features")
    ts.spec.save(spark, f"{art}/spec")
    scored_test = scored.where(F.col("split") == "test")
    mt.roc_curve(scored_test).write.mode("overwrite").parquet(f"{art}/roc_test")
    mt.confusion_matrix(scored_test).write.mode("overwrite").parquet(f"{art}/confusion_test")
    scored.unpersist()
    record = spark.createDataFrame(
        [(run_name, model_name, {k: str(v) for k, v in params.items()},
          *[vm[m] for m in RUN_METRICS], *[tm[m] for m in RUN_METRICS])],
        "run_name string, model_name string, params map<string,string>, "
        + ", ".join(f"{s}_{m} double" for s in ("val", "test") for m in RUN_METRICS))
    # one folder per run: re-running a run replaces its record instead of duplicating it, and
    # runs trained concurrently never write to the same folder
    record.coalesce(1).write.mode("overwrite").parquet(f"{runs_root}/runs/run={run_name}")
    return record


def read_runs(spark: SparkSession, runs_root: str) -> DataFrame:
    return spark.read.parquet(f"{runs_root}/runs").select(*RUN_COLUMNS)


def load_run_model(spark: SparkSession, runs_root: str, run_name: str) -> PipelineModel:
    """Reload a run's saved pipeline by its run id."""
    return PipelineModel.load(f"{runs_root}/artifacts/{run_name}/model")


def load_run_features(spark: SparkSession, runs_root: str, run_name: str) -> tuple[pp.FeatureSpec, list[str]]:
    """A run's fitted feature spec and the features that its classifier takes, in order."""
    art = f"{runs_root}/artifacts/{run_name}"
    return pp.FeatureSpec.load(spark, f"{art}/spec"), [r[0] for r in spark.read.parquet(f"{art}/features").collect()]


def recorded_runs(spark: SparkSession, runs_root: str) -> set[str]:
    from orderlens.sources.lake import path_exists
    if not path_exists(spark, f"{runs_root}/runs"):
        return set()
    return {r[0] for r in spark.read.parquet(f"{runs_root}/runs").select("run_name").collect()}


def _cost(run: tuple[str, str, dict]) -> float:
    """Rough relative training cost, to start the longest runs first."""
    _, model_name, params = run
    trees = float(params.get("n_estimators", 1))
    if model_name in ("boosted_trees", "deep_boosted_trees"):
        return trees * float(params.get("max_depth", 6))
    return trees if "forest" in model_name else 50.0


def experiment_grid(spark: SparkSession, ts: TrainingSet | None, runs_root: str,
                    grid: list[tuple[str, str, dict]] = GRID, training=None, parallelism: int = 4) -> DataFrame:
    """Train every run of the grid that the runs table does not hold yet (so an interrupted
    grid resumes where it stopped) and return the runs table.

    Runs are independent fits over the same cached split, so up to ``parallelism`` of them
    are submitted at once from driver threads (Spark schedules their jobs side by side);
    boosting runs in particular issue many small jobs and leave cores idle on their own."""
    done = recorded_runs(spark, runs_root)
    todo = sorted([r for r in grid if r[0] not in done], key=_cost, reverse=True)
    if todo:
        ts = ts if ts is not None else training()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [pool.submit(train_and_evaluate, spark, ts, name, model, params, runs_root)
                       for name, model, params in todo]
            for f in futures:
                f.result()
    return read_runs(spark, runs_root)


def leaderboard(runs: DataFrame, digits: int = 4) -> DataFrame:
    """Runs by test F1 (best first; NULL last; ties by run name), metrics rounded half-even."""
    metrics_cols = [c for c in RUN_COLUMNS if c.startswith(("val_", "test_"))]
    top = runs.orderBy(F.desc_nulls_last("test_f1"), "run_name")
    # a runs table has one row per run (tens of rows), so a global rank is cheap
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("test_f1"), "run_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "run_name", "model_name",
                      *[F.bround(c, digits).alias(c) for c in metrics_cols])


def feature_importance(coef: DataFrame, k: int = 20) -> DataFrame:
    """The k features with the largest |coefficient| (intercept excluded; ties by name)."""
    from pyspark.sql import Window
    imp = coef.where(F.col("feature") != "(intercept)").select("feature", F.abs("coefficient").alias("importance"))
    top = imp.orderBy(F.desc("importance"), "feature").limit(k)
    w = Window.orderBy(F.desc("importance"), "feature")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def tree_importance(model: PipelineModel, names: list[str], top: int = 20) -> list[tuple[int, str, float]]:
    """Rank, name and importance (share of the impurity decrease) of a tree model's strongest features."""
    strongest = sorted(zip(names, map(float, model.stages[-1].featureImportances.toArray()), strict=True), key=lambda f: (-f[1], f[0]))
    return [(rank, name, value) for rank, (name, value) in enumerate(strongest[:top], 1)]


def validation_curve(spark: SparkSession, ts: TrainingSet, cs: tuple[float, ...] = (0.1, 1.0, 10.0), folds: int = 3) -> DataFrame:
    """Mean train and held-out F1 of the balanced logistic model over stratified folds of
    the train split (fold = within-class train rank mod 3); scaler and weights are refitted
    on the training folds of each split.  The rows of a split are scaled and packed once for every C:
    held-out rows have weight 0 in the fits, and one pass scores all models."""
    prepared = ts.prepared.where(F.col("split") == "train").withColumn("fold", (F.col("train_rank") % folds).cast("int"))
    steps = int(md.PRESETS["logistic"].get("max_iter", 2000))
    scores: dict[tuple[int, bool], list[float]] = {(i, held): [] for i in range(len(cs)) for held in (False, True)}
    for f in range(folds):
        fit_rows = prepared.where(F.col("fold") != f)
        spec = _refit_scaler(ts.spec, fit_rows)
        counts = {r["label"]: r["count"] for r in fit_rows.groupBy("label").count().collect()}
        n = sum(counts.values())
        weighted = with_weights(prepared, {k: n / (2.0 * v) for k, v in counts.items()}).withColumn(
            "weight", F.when(F.col("fold") == f, 0.0).otherwise(F.col("weight")))
        rows = md.logistic_input(weighted, md.preprocessing(spec.over_columns(), spec.kept), len(spec.kept), weighted=True)
        with cached(logistic.packed(rows)) as blocks:
            if len(counts) == 2:
                with ThreadPoolExecutor(len(cs)) as pool:
                    models = list(pool.map(lambda c: logistic.fit_packed(blocks, len(spec.kept), c, steps), cs))
            else:  # a single class is always right
                models = [(np.zeros(len(spec.kept)), np.inf if 1 in counts else -np.inf)] * len(cs)
            scored = logistic.score_packed(blocks, models).withColumn("held", F.col("weight") == 0)
            for r in mt.binary_metrics(scored, by=["model", "held"]).collect():
                scores[r["model"], r["held"]].append(r["f1"])
    results = [(float(c), sum(scores[i, False]) / folds, sum(scores[i, True]) / folds) for i, c in enumerate(cs)]
    return spark.createDataFrame(results, "param_value double, mean_train_f1 double, mean_test_f1 double")


def _refit_scaler(spec: pp.FeatureSpec, fit_rows: DataFrame) -> pp.FeatureSpec:
    found = column_moments(fit_rows, spec.kept, spec.medians)[0]
    return pp.FeatureSpec(names=spec.names, sources=spec.sources, medians=spec.medians, constants=spec.constants,
                          means={n: m.mean for n, m in found.items()},
                          stds={n: math.sqrt(m.squares / m.n) if m.low != m.high else 0.0 for n, m in found.items()})
