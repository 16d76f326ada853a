"""Models and fits against numpy on small rows built here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from delaylab.operators import ridge, transforms
from delaylab.operators import features as fx
from delaylab.operators import linear


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 3 + 1
    cat = rng.choice(["a", "b", "c"], size=n)
    eff = {"a": 0.0, "b": 2.0, "c": -1.0}
    y = 1.5 * x1 - 0.5 * x2 + np.array([eff[c] for c in cat]) + rng.normal(size=n)
    pdf = pd.DataFrame({"id": np.arange(n), "x1": x1, "x2": x2, "cat": cat, "arr_delay": y})
    return spark.createDataFrame(pdf), pdf


def _numpy_ridge(X, y, alpha):
    """sklearn-style ridge on standardised columns (population std), unpenalised intercept."""
    mu, sd = X.mean(0), X.std(0)
    keep = sd > 0
    Z = (X[:, keep] - mu[keep]) / sd[keep]
    yc = y - y.mean()
    w = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ yc)
    return y.mean() + Z @ w


def test_ridge_matches_closed_form_with_one_hot(spark):
    df, pdf = _frame(spark)
    model = linear.train_linear(df, fx.FeaturePipeline([]), ["x1", "x2"], "raw", [3.0], onehot_cols=["cat"], fold=F.lit(0))
    got = model.predict(df, ["id"]).orderBy("id").toPandas()["predicted_delay"].to_numpy()
    X = np.column_stack([pdf.x1, pdf.x2] + [(pdf.cat == v).astype(float) for v in ["a", "b", "c"]])
    want = _numpy_ridge(X, pdf.arr_delay.to_numpy(), 3.0)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_cross_validation_scores_match_refits(spark):
    df, pdf = _frame(spark, 300, 5)
    folds = (pdf.id % 5).to_numpy()
    design = ridge.Design(["x1", "x2"])
    grams = ridge.fold_grams(df, design, "arr_delay", (F.col("id") % 5).cast("int"))
    X = pdf[["x1", "x2"]].to_numpy()
    y = pdf.arr_delay.to_numpy()
    scale = X.std(0)
    res = ridge.cross_validate(grams, [0.1, 10.0], scale)
    for a, row in zip([0.1, 10.0], res.table.itertuples()):
        scores = []
        for f in range(5):
            tr, te = folds != f, folds == f
            mu = X[tr].mean(0)
            Z = (X[tr] - mu) / scale
            w = np.linalg.solve(Z.T @ Z + a * np.eye(2), Z.T @ (y[tr] - y[tr].mean()))
            p = y[tr].mean() + ((X[te] - mu) / scale) @ w
            scores.append(1 - ((y[te] - p) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum())
        assert math.isclose(row.mean_r2, float(np.mean(scores)), rel_tol=1e-9)


def test_search_in_tasks_equals_search_on_driver(spark):
    df, pdf = _frame(spark, 300, 6)
    df = df.withColumn("code", F.when(F.col("cat") == "a", 0).when(F.col("cat") == "b", 1).otherwise(-1))
    design = ridge.Design(["x1", "x2"], [("code", 2)])
    fold, alphas = (F.col("id") % 5).cast("int"), [0.1, 10.0, 1000.0]
    grams = ridge.fold_grams(df, design, "arr_delay", fold)
    want = ridge.cross_validate(grams, alphas)
    entries = ridge.gram_entries(df, design, "arr_delay", fold)
    scale = ridge.listed_feature_scale(entries, design)
    got = ridge.cross_validate_in_tasks(entries, design, alphas, scale)
    assert np.allclose(scale, ridge.feature_scale(grams.sum(axis=0)), rtol=1e-12)
    assert np.allclose(got.table.astype(float), want.table.astype(float), rtol=1e-9)
    assert got.fit.alpha == want.fit.alpha and math.isclose(got.fit.intercept, want.fit.intercept, rel_tol=1e-9)
    assert np.allclose(got.fit.weights, want.fit.weights, rtol=1e-9)


def test_one_hot_models_bring_no_matrix_to_the_driver(spark, monkeypatch):
    df, _ = _frame(spark)
    monkeypatch.setattr(ridge, "fold_grams", lambda *a, **k: pytest.fail("matrices were collected"))
    model = linear.train_linear(df, fx.FeaturePipeline([]), ["x1", "x2"], "raw", [0.1, 3.0], onehot_cols=["cat"])
    assert model.alpha in (0.1, 3.0) and len(model.cv_table) == 2


def test_saved_model_predicts_identically(spark, small_dir):
    from delaylab.plans import inputs, models
    from delaylab.session import new_run_dir

    train, test = inputs.cleaned_splits(spark, small_dir)
    model = models.fit_final_model(spark, small_dir, train)
    path = new_run_dir(spark, "test_model")
    model.save(spark, path)
    loaded = linear.LinearModel.load(spark, path, events=inputs.events(spark, small_dir))
    a = model.predict(test, ["id"]).select("id", "predicted_delay")
    b = loaded.predict(test, ["id"]).select("id", F.col("predicted_delay").alias("p2"))
    j = a.join(b, "id").toPandas()
    assert len(j) == test.count() and np.allclose(j.predicted_delay, j.p2, rtol=1e-12)
    # A row's prediction does not depend on the rows scored with it.
    one = loaded.predict(test.limit(1), ["id"]).first()
    assert math.isclose(one.predicted_delay, j.set_index("id").loc[one.id, "predicted_delay"], rel_tol=1e-12)


def test_yeo_johnson_maximises_likelihood_and_round_trips(spark):
    rng = np.random.default_rng(1)
    y = np.round(rng.lognormal(2, 1, 2000) - 10)
    df = spark.createDataFrame(pd.DataFrame({"arr_delay": y}))
    m = transforms.fit_yeo_johnson(df)
    best = transforms.yj_log_likelihood(df, m.lam)
    for d in (-1e-3, 1e-3):
        assert transforms.yj_log_likelihood(df, m.lam + d) <= best
    back = df.select(m.inverse(m.forward(F.col("arr_delay"))).alias("b"), "arr_delay").toPandas()
    assert np.allclose(back.b, back.arr_delay, rtol=1e-9, atol=1e-9)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=(500, 3)) @ np.array([[2, 0, 0], [1, 1, 0], [0, 0.5, 0.2]])
    df = spark.createDataFrame(pd.DataFrame(a, columns=["a", "b", "c"]))
    m = transforms.fit_pca(df, ["a", "b", "c"])
    vals = np.sort(np.linalg.eigvalsh(np.cov(a.T)))[::-1]
    assert np.allclose(m.eigenvalues, vals, rtol=1e-9)
