"""Saving, comparing and applying all linear models."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylab.operators import linear, metrics, persist
from delaylab.plans import inputs, models
from delaylab.sources.schemas import SUBMISSION_KEYS


# One model of each kind: clipped, transformed and plain targets, one-hot codes, group statistics and weather.
NAMES = ["distance_only", "airport_size", "all_dummies", "selective_linear", "final"]


@pytest.fixture(scope="module")
def tables(small_dir, tmp_path_factory):
    """The tables in a folder of their own, from which flights can go once the models are saved."""
    path = tmp_path_factory.mktemp("tables")
    for name in os.listdir(small_dir):
        shutil.copy(f"{small_dir}/{name}", path / name)
    return str(path)


@pytest.fixture(scope="module")
def compared(spark, tables):
    return models.compare_linear_models(spark, tables, NAMES).toPandas().set_index("model")


def test_each_model_is_scored_once(compared):
    assert len(compared) == len(NAMES)
    least_squares = compared.index[compared["alpha"].isna()]
    assert set(least_squares) == {"distance_only_model", "airport_size_model"}
    in_minutes = compared.loc[["selective_linear_model", "train_final_model"]]
    assert np.allclose(in_minutes["r2_target"], in_minutes["r2_raw"])


def test_saved_models_predict_what_their_own_jobs_return(spark, tables, compared):
    test, events = inputs.cleaned_test(spark, tables), inputs.events(spark, tables)
    for name, job in (("all_dummies", models.all_dummies_model), ("airport_size", models.airport_size_model)):
        loaded = linear.LinearModel.load(spark, persist.last_model(spark, name, tables), events=events)
        own = job(spark, tables).cache()
        before, after = (df.orderBy("id").toPandas()["predicted_delay"] for df in (own, loaded.predict(test, ["id"])))
        assert len(before) and np.allclose(before, after, rtol=1e-9, equal_nan=True), name
        truth = test.select("id", "arr_delay")
        scores = metrics.r2_scores(own.join(truth, "id"), "arr_delay", "predicted_delay").first()
        assert scores.n == compared.loc[f"{name}_model", "n"] and np.isclose(scores.r2_raw, compared.loc[f"{name}_model", "r2_raw"], rtol=1e-9)


def test_submission_uses_saved_models_only(spark, tables, compared):
    os.rename(f"{tables}/flights.parquet", f"{tables}/flights-gone.parquet")
    try:
        found = models.submit_linear_models(spark, tables, NAMES)
        final = models.score_submission(spark, tables).withColumnRenamed("predicted_delay", "own")
        scored = spark.read.parquet(f"{tables}/flights_to_score.parquet").count()
        assert found.columns[:5] == SUBMISSION_KEYS and found.columns[5:] == NAMES
        assert found.count() == scored == final.count()
        both = [df.groupBy(*SUBMISSION_KEYS).agg(F.sum(c).alias(c)) for df, c in ((found, "final"), (final, "own"))]
        rows = both[0].join(both[1], SUBMISSION_KEYS).toPandas()
        assert len(rows) and np.allclose(rows["final"].astype(float), rows["own"].astype(float), rtol=1e-9, equal_nan=True)
    finally:
        os.rename(f"{tables}/flights-gone.parquet", f"{tables}/flights.parquet")


def test_last_model_belongs_to_its_data(spark, small_dir):
    assert persist.last_model(spark, "no such model", small_dir) is None
    persist.list_model(spark, "made up", "/a", "/first")
    persist.list_model(spark, "made up", "/a", "/second")
    assert persist.last_model(spark, "made up", "/a") == "/second"
    assert persist.last_model(spark, "made up", "/b") is None
