"""Running counts and feature correlations against numpy."""

import numpy as np
import pandas as pd
import pytest

from delaylab.operators import features
from delaylab.plans import feature_jobs


def test_numeric_columns_are_chosen_by_type(spark):
    df = spark.createDataFrame([], "id long, a int, b string, c double, d date, e decimal(4,1)")
    assert features.numeric_columns(df, ["id"]) == ["a", "c", "e"]


def test_screened_features_are_known_before_departure(spark, small_dir):
    found = feature_jobs.screen_features(spark, small_dir).toPandas().set_index("feature")
    assert len(found) == 96 and not {"dep_delay", "taxi_out", "arr_delay", "id"} & set(found.index)
    assert (found["n_train"] > 0).all() and found[["r_train", "r_test"]].abs().max().max() <= 1
