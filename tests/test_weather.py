from pyspark.sql import functions as F

from delaylab.operators import weather
from delaylab.plans import inputs, weather_jobs
from delaylab.plans.sql import reference_sql
from tests.oracle import assert_same


def test_enrich_weather_events_matches_double_join(spark, mid_dir):
    got = weather_jobs.enrich_weather_events(spark, mid_dir)
    assert_same(got, mid_dir, reference_sql("enrich_weather_events"))


def test_weather_severity_delay_matches_reference(spark, mid_dir):
    got = weather_jobs.weather_severity_delay(spark, mid_dir)
    assert_same(got, mid_dir, reference_sql("weather_severity_delay"))


def test_interval_join_plan_has_no_nested_loop(spark, small_dir):
    plan = weather_jobs.enrich_weather_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_interval_join_reads_flights_once(spark, small_dir):
    joined = weather.add_event_weather(inputs.curated(spark, small_dir), inputs.events(spark, small_dir))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("flights.parquet") == 1 and plan.count("BroadcastHashJoin") == 2
