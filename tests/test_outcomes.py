"""Tree tuning, delay causes and the feature guard on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from delaylab.operators import prepare
from delaylab.plans import outcome_jobs


def test_main_cause_takes_the_earlier_of_equal_ones(spark):
    columns = ", ".join(f"{c}_delay double" for c in outcome_jobs.CAUSES)
    rows = [(None, 5.0, 5.0, 0.0, None), (0.0, None, 0.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0, 9.0)]
    found = spark.createDataFrame(rows, columns).select(outcome_jobs.main_cause().alias("k")).collect()
    assert [r.k for r in found] == [1, None, 4]


def test_features_unknown_before_departure_are_rejected():
    prepare.require_known_before_departure(["distance", "tail_num"])
    with pytest.raises(ValueError, match="dep_delay"):
        prepare.require_known_before_departure(["distance", "dep_delay"])


def test_outcome_probabilities(spark, small_dir):
    cancelled = outcome_jobs.cancellation_model(spark, small_dir)
    assert cancelled.where("p_cancelled > 0 and p_cancelled < 1").count() == cancelled.count() > 0
    causes = outcome_jobs.delay_cause_model(spark, small_dir)
    total = sum(F.col(f"p_{c}") for c in outcome_jobs.CAUSES)
    assert causes.where(F.abs(total - 1) < 1e-6).count() == causes.count() > 0
