"""Declared schemas of the raw input tables and the curated flights table.

Every read uses one of these: schemas are never inferred. Raw tables store
``fl_date`` as text; curation turns it into a date.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

# Scheduled columns, known before departure: all that scoring input carries.
SCHEDULE_FIELDS = [
    ("fl_date", S),
    ("mkt_unique_carrier", S),
    ("branded_code_share", S),
    ("mkt_carrier", S),
    ("mkt_carrier_fl_num", I),
    ("op_unique_carrier", S),
    ("tail_num", S),
    ("op_carrier_fl_num", I),
    ("origin_airport_id", I),
    ("origin", S),
    ("origin_city_name", S),
    ("dest_airport_id", I),
    ("dest", S),
    ("dest_city_name", S),
    ("crs_dep_time", I),
    ("crs_arr_time", I),
    ("crs_elapsed_time", D),
    ("distance", D),
]

# Outcome columns of labelled flights, in table order.
OUTCOME_FIELDS = [
    ("dep_time", D),
    ("dep_delay", D),
    ("taxi_out", D),
    ("wheels_off", D),
    ("wheels_on", D),
    ("taxi_in", D),
    ("arr_time", D),
    ("arr_delay", D),
    ("cancelled", I),
    ("cancellation_code", S),
    ("diverted", I),
    ("dup", S),
    ("actual_elapsed_time", D),
    ("air_time", D),
    ("flights", D),
    ("carrier_delay", D),
    ("weather_delay", D),
    ("nas_delay", D),
    ("security_delay", D),
    ("late_aircraft_delay", D),
    ("first_dep_time", D),
    ("total_add_gtime", D),
    ("longest_add_gtime", D),
    ("no_name", S),
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_FLIGHTS = _struct([("id", L)] + SCHEDULE_FIELDS + OUTCOME_FIELDS)
RAW_FLIGHTS_TO_SCORE = _struct(SCHEDULE_FIELDS)

WEATHER_EVENTS = _struct(
    [
        ("event_id", S),
        ("event_type", S),
        ("severity", S),
        ("start_time_utc", T.TimestampNTZType()),
        ("end_time_utc", T.TimestampNTZType()),
        ("time_zone", S),
        ("iata_code", S),
    ]
)
DAILY_WEATHER = _struct([("city", S), ("date", T.DateType()), ("conditions", S)])
WEATHER_RESPONSES = _struct(
    [("place", S), ("date", S), ("fetched_at", T.TimestampNTZType()), ("body", S)]
)
PASSENGERS = _struct(
    [
        ("year", I),
        ("month", I),
        ("unique_carrier", S),
        ("origin", S),
        ("dest", S),
        ("origin_city_name", S),
        ("dest_city_name", S),
        ("passengers", D),
        ("seats", D),
    ]
)
FUEL_CONSUMPTION = _struct(
    [("unique_carrier", S), ("year", I), ("month", I), ("total_gallons", D)]
)
EMBEDDINGS = _struct(
    [("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)]
)

RAW_SCHEMAS = {
    "flights": RAW_FLIGHTS,
    "flights_to_score": RAW_FLIGHTS_TO_SCORE,
    "weather_events": WEATHER_EVENTS,
    "daily_weather": DAILY_WEATHER,
    "daily_weather_2020": DAILY_WEATHER,
    "weather_responses": WEATHER_RESPONSES,
    "passengers": PASSENGERS,
    "fuel_consumption": FUEL_CONSUMPTION,
    "embeddings": EMBEDDINGS,
}

# Columns that P1-style cleaning requires and drops (see operators.prepare).
OPERATIONAL_COLUMNS = [
    "tail_num",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "actual_elapsed_time",
    "air_time",
]
SPARSE_COLUMNS = [
    "cancellation_code",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "first_dep_time",
    "total_add_gtime",
    "longest_add_gtime",
    "no_name",
]

# Numeric flight measures used by the describe, correlation and PCA reports.
NUMERIC_MEASURES = [
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "distance",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "actual_elapsed_time",
    "air_time",
]

LABEL = "arr_delay"
SUBMISSION_KEYS = ["fl_date", "mkt_carrier", "mkt_carrier_fl_num", "origin", "dest"]
