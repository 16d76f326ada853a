"""Encoders and the interval join on small rows built here."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from delaylab.operators import encoders, transforms, weather
from delaylab.operators.metrics import r2_scores


def test_group_stats_fallbacks(spark):
    train = spark.createDataFrame([("A", 0.0), ("A", 10.0), ("A", 20.0), ("B", 50.0)], "k string, arr_delay double")
    score = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None)], "id int, k string")
    m = encoders.GroupStatsEncoder(["k"]).fit(train)
    got = {r.id: tuple(r)[2:] for r in m.transform(score).orderBy("id").collect()}
    assert got[1] == (10.0, 10.0, 10.0, 0.0, 20.0)
    assert got[2] == (50.0, 50.0, 10.0, 50.0, 50.0)
    assert got[3] == (20.0, 15.0, 10.0, 0.0, 50.0) == got[4]


def test_many_keys_match_plain_statistics(spark):
    r = np.random.default_rng(1)
    rows = pd.DataFrame({
        "id": range(900), "a": r.integers(0, 40, 900).astype(str), "b": r.integers(0, 3, 900), "arr_delay": np.round(r.normal(1e6, 40, 900), 1),
    })
    train = spark.createDataFrame(rows)
    model = encoders.GroupStatsEncoder(["a", "b"], fold=(F.col("id") % 5).cast("int")).fit(train)
    whole, held_out = (f(train).toPandas().set_index("id") for f in (model.transform, model.transform_training))
    for key in ("a", "b"):
        stats = rows.groupby(key)["arr_delay"].agg(["mean", "median", "std", "min", "max"])
        for i in range(0, 900, 7):
            others = rows[(rows.id % 5 != i % 5) & (rows[key] == rows[key][i])]["arr_delay"]
            for stat in encoders.STATS:
                assert np.isclose(whole[f"{key}_delay_{stat}"][i], stats[stat][rows[key][i]], rtol=1e-12, atol=1e-6)
                if len(others) > 1:
                    assert np.isclose(held_out[f"{key}_delay_{stat}"][i], getattr(others, stat)(), rtol=1e-12, atol=1e-6)


def test_in_sample_stats_have_null_std_for_one_row_groups(spark):
    df = spark.createDataFrame([(1, "A", 0.0), (2, "A", 10.0), (3, "A", 20.0), (4, "B", 50.0), (5, None, 1.0)], "id int, k string, arr_delay double")
    got = {r.id: r for r in encoders.in_sample_group_stats(df, "k").collect()}
    assert got[4].k_delay_std is None and got[1].k_delay_std == 10.0
    assert got[5].k_delay_mean is None


def test_route_mean_ties_go_to_smaller_key(spark):
    train = spark.createDataFrame([("A", "X", 10.0), ("B", "X", 30.0), ("C", "X", 5.0), ("C", "X", 5.0)], "origin string, dest string, arr_delay double")
    m = encoders.RouteMeanEncoder(["origin", "dest"], 2).fit(train)
    got = {r.origin: (r.origin__dest_mean, r.has_origin__dest_mean) for r in m.transform(train.select("origin", "dest").distinct()).collect()}
    assert got["C"] == (5.0, 1) and got["A"] == (10.0, 1)
    assert got["B"] == (12.5, 0)


def test_one_hot_unseen_values_give_zeros_and_other(spark):
    train = spark.createDataFrame([("a",), ("b",), ("b",)], "c string")
    m = encoders.OneHotEncoder(["c"]).fit(train)
    score = spark.createDataFrame([("b",), ("c",)], "c string")
    assert [tuple(r) for r in score.select(*m.columns()).collect()] == [(0, 1), (0, 0)]
    top = encoders.OneHotEncoder(["c"], {"c": 1}).fit(train)
    assert [tuple(r) for r in score.select(*top.columns()).collect()] == [(1, 0), (0, 1)]


def test_one_hot_rows_equal_column_expressions(spark):
    train = spark.createDataFrame([("St. A", 1), ("b", 2), ("b", 3), (None, 3)], "c string, n int")
    rows = spark.createDataFrame([(1, "b", 2), (2, "new", None), (3, None, 9), (4, "St. A", 1), (4, "St. A", 1)], "id int, c string, n int")
    m = encoders.OneHotEncoder(["c", "n"], {"c": 1}).fit(train)
    got, want = m.transform(rows, ["id"]), rows.select("id", *m.columns())
    assert got.dtypes == want.dtypes and sorted(got.collect()) == sorted(want.collect())
    assert [tuple(r) for r in m.with_indexes(rows).orderBy("id").select("c__index", "n__index").collect()] == [(0, 1), (1, -1), (1, -1), (1, 0), (1, 0)]


def test_one_hot_work_does_not_grow_with_the_vocabulary(spark):
    """A text is looked up once; its 0/1 columns compare numbers."""
    rows = spark.createDataFrame([("v1",)], "c string")
    m = encoders.OneHotModel({"c": [f"v{i}" for i in range(50)]}, {})
    plan = m.transform(rows, [])._jdf.queryExecution().optimizedPlan().toString()
    assert "= v49" not in plan and plan.count("Join") == 1


def test_scaler_population_std_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    m = transforms.fit_scaler(df, ["x", "k"])
    got = m.transform(df, "_z").select("x_z", "k_z").collect()
    assert [round(r.x_z, 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert [r.k_z for r in got] == [0.0, 0.0, 0.0]


def test_r2_scores(spark):
    df = spark.createDataFrame([(-10.0, -5.0), (0.0, 5.0), (10.0, 5.0), (20.0, 15.0)], "y double, p double")
    r = r2_scores(df, "y", "p").first()
    assert round(r.r2_raw, 6) == 0.8 and round(r.r2_clipped, 6) == 0.727273 and round(r.r2_late_only, 6) == 0.0


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id string, event_type string, severity string, start_time_utc timestamp_ntz, end_time_utc timestamp_ntz, time_zone string, iata_code string")


def test_interval_join_edges(spark):
    t0 = dt.datetime(2019, 6, 1, 12, 0)
    # Times are UTC; the zone is UTC so local equals UTC.
    ev = _events(spark, [
        ("e1", "Rain", "Light", t0, t0 + dt.timedelta(hours=2), "UTC", "AAA"),
        ("e2", "Fog", "Severe", t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=3), "UTC", "AAA"),
        ("e2", "Fog", "Severe", t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=3), "UTC", "AAA"),
        ("e3", "Snow", "Heavy", t0 - dt.timedelta(days=1), t0 + dt.timedelta(days=1), "UTC", "BBB"),
    ])
    flights = spark.createDataFrame([
        (1, "AAA", "BBB", t0, t0),
        (2, "AAA", "ZZZ", t0 + dt.timedelta(hours=1, minutes=30), t0),
        (3, "AAA", "AAA", t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=3, minutes=1)),
        (4, "QQQ", "QQQ", t0, None),
    ], "id int, origin string, dest string, fl_date_crs_dep_time timestamp_ntz, fl_date_crs_arr_time timestamp_ntz")
    got = {r.id: r for r in weather.event_weather_columns(flights, weather.localize_events(ev), 60).collect()}
    assert (got[1].rain_o, got[1].fog_o, got[1].severity_o, got[1].snow_d, got[1].severity_d) == (1, 0, 1, 1, 3)
    assert (got[2].rain_o, got[2].fog_o, got[2].severity_o) == (1, 1, 3)
    assert (got[3].fog_o, got[3].severity_o, got[3].fog_d) == (1, 3, 0)
    assert all(getattr(got[4], c) == 0 for c in weather.EVENT_COLUMNS)
    assert len(got) == 4


def test_interval_join_with_no_events(spark):
    ev = _events(spark, [])
    flights = spark.createDataFrame([(1, "AAA", "BBB", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1))],
                                    "id int, origin string, dest string, fl_date_crs_dep_time timestamp_ntz, fl_date_crs_arr_time timestamp_ntz")
    r = weather.event_weather_columns(flights, weather.localize_events(ev)).collect()
    assert len(r) == 1 and all(getattr(r[0], c) == 0 for c in weather.EVENT_COLUMNS)


def test_daily_weather_needs_both_ends(spark):
    d = dt.date(2019, 1, 1)
    daily = spark.createDataFrame([("X, AA", d, "Clear"), ("X, AA", d, "Clear"), ("Y, BB", d, None)], "city string, date date, conditions string")
    flights = spark.createDataFrame([(1, "X, AA", "Z, CC", d), (2, "X, AA", "Y, BB", d)], "id int, origin_city_name string, dest_city_name string, fl_date date")
    got = {r.id: tuple(r)[1:] for r in weather.daily_weather_columns(flights, daily).collect()}
    assert got[1] == ("Unknown",) * 4
    assert got[2] == ("Clear", None, "Sunny", "Unknown")
