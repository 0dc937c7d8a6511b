"""Model properties: the logistic fit solves the C-form objective, trees beat the majority class on a planted signal, and a
reloaded pipeline scores identically."""

from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderlens.ml import experiments as ex, logistic, models as md, prepare as pp


def _planted(spark, n=600, seed=3):
    # made-up rows for the test: two informative features, one noise feature, 70/30 classes
    rng = np.random.default_rng(seed)
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = (1.5 * x1 - x2 + 0.3 * rng.normal(size=n) > -0.8).astype(int)
    rows = [(f"o{i:04d}", "r", int(y[i]), float(x1[i]), float(x2[i]), float(x3[i])) for i in range(n)]
    return spark.createDataFrame(rows, "order_id string, review_id string, is_satisfied int, a double, b double, c double")


def _newton(X, y, s, C):
    """Minimise 0.5|w|² + C Σ s_i log(1 + exp(-y_i (w·x_i + b))) with the intercept unpenalised."""
    n, k = X.shape
    Z = np.hstack([X, np.ones((n, 1))])
    ys = 2 * y - 1
    theta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[k, k] = 0.0
    for _ in range(100):
        m = ys * (Z @ theta)
        p = 1 / (1 + np.exp(m))
        grad = reg @ theta - C * Z.T @ (s * ys * p)
        H = reg + C * (Z.T * (s * p * (1 - p))) @ Z
        step = np.linalg.solve(H, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_logistic_matches_newton_solution(spark):
    ts = ex.training_set(_planted(spark))
    model, names = ex.fit_run(ts, "logistic", dict(md.PRESETS["logistic"]))
    got = dict(md.coefficients(model, names))
    train = pp.scaled_rows(ts.prepared.where(F.col("split") == "train"), ts.spec).toPandas()
    X = train[names].values
    y = train["label"].values
    w = {k: v[1] for k, v in ts.weights.items()}
    s = np.where(y == 1, w[1], w[0])
    theta = _newton(X, y, s, 1.0)
    for i, n in enumerate(names):
        assert abs(got[n] - theta[i]) < 1e-4
    assert abs(got["(intercept)"] - theta[-1]) < 1e-4


def test_logistic_takes_few_passes_over_nearly_dependent_features(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 1))
    X = np.hstack([base + 1e-4 * rng.normal(size=(500, 6)), rng.normal(size=(500, 2))])
    y = (X[:, 0] + X[:, 6] + rng.normal(size=500) > 0).astype(int)
    rows = spark.createDataFrame([(*map(float, x), int(v), 1.0) for x, v in zip(X, y)], [*(f"f_{i}" for i in range(8)), "label", "weight"])
    w, b = logistic.fit_logistic(rows, c=1.0, max_steps=12)
    assert np.abs(np.append(w, b) - _newton(X, y, np.ones(500), 1.0)).max() < 1e-8
    model = logistic.as_model(spark, w, b, featuresCol="features_vec", labelCol="label")
    assert (model.coefficients.toArray() == w).all() and model.intercept == b


def test_forest_beats_majority_and_reload_scores_identically(spark, scratch):
    ts = ex.training_set(_planted(spark))
    model, names = ex.fit_run(ts, "random_forest", {"n_estimators": 20, "max_depth": 5, "min_samples_leaf": 5})
    test = ts.rows.where(F.col("split") == "test")
    scored = md.score(model, test, ["order_id", "label"]).toPandas()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert (scored.prediction == scored.label).mean() > majority
    model.write().overwrite().save(f"{scratch}/m")
    again = md.score(PipelineModel.load(f"{scratch}/m"), test, ["order_id", "label"]).toPandas()
    assert (scored.sort_values("order_id").score.values == again.sort_values("order_id").score.values).all()


def test_training_rows_are_kept_without_maps_and_models_still_take_them(spark):
    flags = F.create_map(F.lit("state_SP"), (F.col("a") > 0).cast("int"), F.lit("state_RJ"), (F.col("a") <= 0).cast("int"))
    rows = _planted(spark).withColumn("level_flags", flags)
    ts = ex.training_set(rows)
    assert not [c for c, t in ts.prepared.dtypes if t.startswith("map")]
    model, names = ex.fit_run(ts, "logistic", dict(md.PRESETS["logistic"]))
    assert {"state_SP", "state_RJ"} < set(names)
    raw = {r["order_id"]: r["score"] for r in md.score(model, rows, ["order_id"]).collect()}
    from_columns = md.score(md.over_columns(model, ts.spec, names), ts.prepared, ["order_id"]).collect()
    assert raw == {r["order_id"]: r["score"] for r in md.score(model, ts.rows, ["order_id"]).collect()}
    assert raw == {r["order_id"]: r["score"] for r in from_columns}


def test_validation_curve_packs_each_fold_once_and_scores_like_single_fits(spark, monkeypatch):
    packs, packed = [], logistic.packed
    monkeypatch.setattr(logistic, "packed", lambda rows: packs.append(1) or packed(rows))
    ts = ex.training_set(_planted(spark))
    found = {r["param_value"]: r for r in ex.validation_curve(spark, ts, (0.1, 1.0)).collect()}
    assert len(packs) == 3
    train = pp.scaled_rows(ts.prepared.where(F.col("split") == "train"), replace(ts.spec, means=dict.fromkeys("abc", 0.0), stds=dict.fromkeys("abc", 1.0))).toPandas()
    X, y, fold = train[["a", "b", "c"]].values, train["label"].values, train["train_rank"].values % 3
    for c in (0.1, 1.0):
        scores = []
        for f in range(3):
            fit = fold != f
            Z = (X - X[fit].mean(0)) / X[fit].std(0)
            theta = _newton(Z[fit], y[fit], np.where(y[fit] == 1, fit.sum() / 2 / (y[fit] == 1).sum(), fit.sum() / 2 / (y[fit] == 0).sum()), c)
            guess = Z @ theta[:3] + theta[3] > 0
            scores.append([2 * (guess & (y == 1) & part).sum() / (guess[part].sum() + y[part].sum()) for part in (fit, ~fit)])
        assert np.allclose(np.mean(scores, 0), [found[c]["mean_train_f1"], found[c]["mean_test_f1"]])
