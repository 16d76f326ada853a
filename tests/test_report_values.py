"""Reports, statistics and jobs on small made-up tables whose answers are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaylab.operators import linear, prepare, reports, weather
from delaylab.operators import features as fx
from delaylab.plans import curation, models, report_jobs, weather_jobs
from delaylab.session import new_run_dir
from delaylab.sources import schemas, tables
from delaylab.streaming import jobs


def _flights(spark, rows, folder=None):
    """A raw flights table in a folder of files, with the given columns and null elsewhere."""
    path = folder or new_run_dir(spark, "test_flights")
    schema = schemas.RAW_SCHEMAS["flights"]
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).repartition(2).write.parquet(f"{path}/flights.parquet")
    return path


def test_a_column_without_values_has_a_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    found = {r.column_name: (r["count"], r.mean, r.q50) for r in reports.describe(df, ["a", "b"]).collect()}
    assert found == {"a": (2, 2.0, 2.0), "b": (0, None, None)}


def test_half_of_all_flights_reached_exactly(spark):
    rows = [{"id": i, "fl_date": "2018-01-01", "origin_city_name": f"Town, {'AA' if i < 29 else 'BB' if i < 56 else 'CC'}", "mkt_carrier_fl_num": 1} for i in range(58)]
    found = report_jobs.state_coverage(spark, _flights(spark, rows)).collect()
    assert [(r.state, r.flights) for r in found] == [("AA", 29)]


def test_features_are_standardised_over_rows_the_line_is_not_fitted_on(spark):
    df = spark.createDataFrame([(i, float(i), 2.0 * i, i < 20) for i in range(60)], "id long, x double, arr_delay double, used boolean")
    model = linear.train_linear(df, fx.FeaturePipeline([]), ["x"], "raw", [1.0], fit_filter=F.col("used"))
    assert model.fit.scale[0] == pytest.approx((sum((i - 29.5) ** 2 for i in range(60)) / 60) ** 0.5)


def test_delays_by_weather_class_in_one_row_per_side(spark):
    day = dt.date(2018, 1, 1)
    flights = spark.createDataFrame([("A", "B", day, 5.0, 7.0)], "origin_city_name string, dest_city_name string, fl_date date, dep_delay double, arr_delay double")
    daily = spark.createDataFrame([("A", day, "Rain"), ("B", day, "Clear")], "city string, date date, conditions string")
    found = {r.side: r.v for r in weather.delays_by_class(flights, daily).collect()}
    assert found == {"origin": 5.0, "dest": 7.0}


def test_unsound_splits_are_refused(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    prepare.require_sound_split(prepare.audit_split(source, source.where("id = 1"), source.where("id = 2")))
    with pytest.raises(ValueError, match="missing_rows"):
        prepare.require_sound_split(prepare.audit_split(source, source.where("id = 1"), source.where("id = 3")))


def test_carriers_are_compared_in_one_scan_of_flights(spark, small_dir):
    df = report_jobs.carrier_comparison(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 3


def test_profiles_add_up(spark, small_dir):
    found = report_jobs.delay_profiles(spark, small_dir).collect()
    total = curation.clean_training_rows(spark, small_dir).count()
    assert sum(r.flights for r in found if r.profile == "hour") == total
    assert {r.bucket for r in found if r.profile == "hour"} <= set(range(24)) and any(r.profile == "route_mean" for r in found)


def test_route_forecast_keeps_every_row(spark, small_dir):
    found = models.route_history_forecast(spark, small_dir)
    assert found.count() == spark.read.parquet(f"{small_dir}/flights_to_score.parquet").count()
    assert found.where("origin__dest_mean is null").count() == 0


def test_tables_named_by_the_caller_are_written(spark, small_dir):
    out = new_run_dir(spark, "test_outputs")
    n = weather_jobs.enrich_weather_events(spark, small_dir, f"{out}/events").count()
    written = spark.read.parquet(f"{out}/events")
    assert written.count() == n and {"arr_delay", "severity_o"} <= set(written.columns)
    merged = weather_jobs.refresh_daily_weather_cache(spark, small_dir, f"{out}/cache").count()
    assert spark.read.parquet(f"{out}/cache/daily_weather").count() == merged
    missing = weather_jobs.missing_city_days(spark, small_dir).count()
    assert spark.read.parquet(f"{out}/cache/missing").count() == missing


def test_stream_reads_folder_tables_and_goes_on_where_it_stopped(spark, small_dir):
    source, run = new_run_dir(spark, "test_source"), new_run_dir(spark, "test_run")
    raw = spark.read.parquet(f"{small_dir}/flights.parquet")
    raw.where("id % 2 = 0").repartition(3).write.parquet(f"{source}/flights.parquet")
    spark.read.parquet(f"{small_dir}/weather_events.parquet").write.parquet(f"{source}/weather_events.parquet")
    first = jobs.stream_enrich_weather_events(spark, source, run).count()
    raw.where("id % 2 = 1 or id % 10 = 0").write.mode("append").parquet(f"{source}/flights.parquet")
    found = {r.id: tuple(r) for r in jobs.stream_enrich_weather_events(spark, source, run).collect()}
    expected = {r.id: tuple(r) for r in weather_jobs.enrich_weather_events(spark, small_dir).collect()}
    assert first == raw.where("id % 2 = 0").select("id").distinct().count()
    assert found == expected
    assert spark.read.parquet(f"{run}/sink").count() == len(expected)
    assert "arr_delay" in spark.read.parquet(f"{run}/sink").columns


def test_dedupe_shuffles_whole_rows_only_for_repeated_ids(spark):
    rows = [(i, f"name {i}", None if i % 3 else float(i)) for i in range(200)]
    repeats = [*rows[:5], *rows[:5], (None, "no id", 1.0), (None, "no id", 1.0)]
    table = spark.createDataFrame(rows + repeats, "id long, name string, delay double")
    for max_rows in (6, 5, 1000):  # six ids repeat: few enough, too many, and a small table
        found = tables.one_row_per_id(table, max_rows)
        assert sorted(map(str, found.collect())) == sorted({str(r) for r in table.collect()})
    plan = tables.one_row_per_id(table, 6)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "Repartition" not in plan


def test_split_audit_tells_nulls_and_neighbouring_columns_apart(spark):
    source = spark.createDataFrame([(1, None, "a"), (2, "b", None), (3, "c", "d"), (4, "", None)], "id long, x string, y string")
    changed = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "cd", ""), (4, None, "")], source.schema)
    audit = prepare.audit_split(source, changed.where("id < 3"), changed.where("id >= 3"))
    assert audit.first().changed_rows == 3
    times = source.select("id", F.timestamp_micros("id").alias("at"))
    later = source.select("id", F.timestamp_micros(F.col("id") + 1).alias("at"))
    assert prepare.audit_split(times, later, later.where("false")).first().changed_rows == 4
    assert "first(" not in audit._jdf.queryExecution().optimizedPlan().toString()  # only digests are shuffled
