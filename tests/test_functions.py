"""Edge cases of the column expressions, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from delaylab.functions import columns as C


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_clock_timestamp_edges(spark):
    rows = [(dt.date(2019, 5, 1), t) for t in (5, 45, 530, 2400)]
    got = spark.createDataFrame(rows, "d date, t int").select(C.clock_timestamp("d", "t").alias("ts")).collect()
    assert [r.ts for r in got] == [
        dt.datetime(2019, 5, 1, 0, 5),
        dt.datetime(2019, 5, 1, 0, 45),
        dt.datetime(2019, 5, 1, 5, 30),
        dt.datetime(2019, 5, 2, 0, 0),
    ]


def test_haul_binnings_at_edges(spark):
    df = spark.createDataFrame([(180.0,), (181.0,), (360.0,), (361.0,), (None,)], "m double")
    got = df.select(C.haul_code("m").alias("h"), C.haul_band("m").alias("b"), C.haul_class("m").alias("c")).collect()
    assert [r.h for r in got] == [1, 2, 2, 3, None]
    assert [r.b for r in got] == ["medium", "medium", "long", "long", None]
    assert [r.c for r in got] == ["Short", "Medium", "Medium", "Long", None]


def test_takeoff_hour_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1250.0,), (1350.0,), (2359.0,), (None,)], "w double")
    assert [r.h for r in df.select(C.takeoff_hour("w").alias("h")).collect()] == [12, 14, 24, None]


def test_clip_at_zero_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (7.0,), (None,)], "y double")
    assert [r.c for r in df.select(C.clip_at_zero("y").alias("c")).collect()] == [0.0, 0.0, 7.0, None]


def test_places_and_states(spark):
    df = spark.createDataFrame([("A/B/C, ST",), ("Plain, XY",), ("NoComma",), ("X/Y",), (None,)], "c string")
    got = df.select(C.deslash("c").alias("p"), C.state_of("c").alias("s")).collect()
    assert [r.p for r in got] == ["A, ST", "Plain, XY", "NoComma", "X", None]
    assert [r.s for r in got] == ["ST", "XY", None, None, None]


def test_weather_class_and_severity(spark):
    df = spark.createDataFrame([("Clear",), ("Rain, Overcast",), ("Snow, Rain, Overcast",), ("",), (None,)], "c string")
    assert [r.w for r in df.select(C.weather_class("c").alias("w")).collect()] == ["Sunny", "Rainy", "Unknown", "Unknown", "Unknown"]
    sev = spark.createDataFrame([("Light",), ("UNK",), ("Moderate",), ("Severe",), ("Other",), ("heavy",), (None,)], "s string")
    assert [r.r for r in sev.select(C.severity_rank("s").alias("r")).collect()] == [1, 1, 2, 3, 3, None, None]


def test_first_day_conditions_tolerates_bad_answers(spark):
    # Made-up service answers for the test, including a cut-off one.
    bodies = ['{"days":[{"conditions":"Clear"}]}', '{"days":[]}', '{"days":[{"conditions":"Rain"}', None, "not json"]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r.c for r in df.select(C.first_day_conditions("b").alias("c")).collect()] == ["Clear", None, None, None, None]


def test_localize_fall_back_interval_ends_before_start(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 11, 3, 5, 50), dt.datetime(2019, 11, 3, 6, 10), "US/Eastern")], "s timestamp_ntz, e timestamp_ntz, z string"
    )
    r = df.select(C.localize_utc("s", "z").alias("s"), C.localize_utc("e", "z").alias("e")).first()
    assert r.s == dt.datetime(2019, 11, 3, 1, 50) and r.e == dt.datetime(2019, 11, 3, 1, 10)


def test_md5_bucket_is_stable(spark):
    df = spark.range(1000).select(C.md5_bucket("729:", "id", 100).alias("b"))
    again = spark.range(1000).repartition(7).select(C.md5_bucket("729:", "id", 100).alias("b"))
    assert sorted(r.b for r in df.collect()) == sorted(r.b for r in again.collect())
    assert df.agg(F.min("b"), F.max("b")).first() == (0, 99)
