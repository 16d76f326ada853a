"""Weather enrichment.

* Events: localise UTC intervals to airport wall time, flag the event type,
  rank the severity.
* Interval join: attach, per flight, the maximum flags and severity of the
  events active at the origin at departure and at the destination at arrival.
* Daily weather: attach each end's conditions text and weather class.
* Daily-weather cache refresh from stored weather-service responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.functions.columns import (
    EVENT_TYPES,
    event_flag,
    first_day_conditions,
    localize_utc,
    severity_rank,
    weather_class,
)
from delaylab.operators.sizing import is_small

WEATHER_VALUE_COLUMNS = EVENT_TYPES + ["severity"]
EVENT_COLUMNS_ORIGIN = [f"{c}_o" for c in WEATHER_VALUE_COLUMNS]
EVENT_COLUMNS_DEST = [f"{c}_d" for c in WEATHER_VALUE_COLUMNS]
EVENT_COLUMNS = EVENT_COLUMNS_ORIGIN + EVENT_COLUMNS_DEST


def localize_events(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Local start and end, seven type flags and a severity rank per event.

    Rows with equal ``event_id`` are copies and collapse to one when ``dedupe``.
    Intervals that end before they start (clocks going back) are kept as is.
    """
    if dedupe:
        events = events.dropDuplicates(["event_id"])
    return events.select(
        "event_id",
        "iata_code",
        localize_utc("start_time_utc", "time_zone").alias("start_time_local"),
        localize_utc("end_time_utc", "time_zone").alias("end_time_local"),
        *[event_flag("event_type", t).alias(t) for t in EVENT_TYPES],
        severity_rank("severity").alias("severity"),
    )


def _bucket(ts, bucket_minutes: int):
    """Index of the ``bucket_minutes``-wide time slot holding a timestamp."""
    day = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minute = F.hour(ts) * 60 + F.minute(ts)
    return day * (1440 // bucket_minutes) + F.floor(minute / bucket_minutes)


def bucketed_events(localized: DataFrame, bucket_minutes: int = 360) -> DataFrame:
    """One row per (event, time slot it overlaps), for the equi-join on (airport, slot).

    Intervals that end before they start match nothing and are dropped here.
    """
    if 1440 % bucket_minutes:
        raise ValueError("bucket_minutes must divide a day")
    valid = localized.filter(
        F.col("start_time_local").isNotNull()
        & F.col("end_time_local").isNotNull()
        & (F.col("end_time_local") >= F.col("start_time_local"))
    )
    return valid.select(
        "iata_code",
        "start_time_local",
        "end_time_local",
        *WEATHER_VALUE_COLUMNS,
        F.explode(
            F.sequence(
                _bucket(F.col("start_time_local"), bucket_minutes),
                _bucket(F.col("end_time_local"), bucket_minutes),
            )
        ).alias("slot"),
    )


def events_by_slot(localized: DataFrame, bucket_minutes: int = 360) -> DataFrame:
    """(iata_code, slot, events): all events that overlap a time slot at an airport, in one array.

    Equal intervals with equal values count once, so an array is bounded by the
    intervals that a slot can hold. Marked for broadcast if the events are few.
    """
    slots = bucketed_events(localized, bucket_minutes)
    event = F.struct("start_time_local", "end_time_local", *WEATHER_VALUE_COLUMNS)
    gathered = slots.groupBy("iata_code", "slot").agg(F.collect_set(event).alias("events"))
    return F.broadcast(gathered) if is_small(slots) else gathered


def add_event_weather(
    flights: DataFrame,
    localized_events: DataFrame,
    bucket_minutes: int = 360,
    dep_ts: str = "fl_date_crs_dep_time",
    arr_ts: str = "fl_date_crs_arr_time",
) -> DataFrame:
    """``flights`` plus 16 columns: per side, the max of 7 flags and severity; 0 when nothing matches.

    Origin events match on ``origin`` and the scheduled departure, destination
    events on ``dest`` and the scheduled arrival, both ends inclusive. Each end of
    a flight looks up the events of its (airport, time slot) and keeps those
    active at its time, so the flights are read once and never grouped. One row
    out per row in, repeats included.
    """
    by_slot = events_by_slot(localized_events, bucket_minutes)
    out = flights
    for airport, ts, suffix in (("origin", dep_ts, "o"), ("dest", arr_ts, "d")):
        side = by_slot.select(F.col("iata_code").alias("_airport"), F.col("slot").alias("_slot"), F.col("events").alias("_events"))
        active = F.filter("_events", lambda e: F.col(ts).between(e.start_time_local, e.end_time_local))
        out = (
            out.join(side, (F.col(airport) == F.col("_airport")) & (_bucket(F.col(ts), bucket_minutes) == F.col("_slot")), "left")
            .withColumn("_active", active)
            .withColumns({f"{c}_{suffix}": F.coalesce(F.array_max(F.col("_active")[c]), F.lit(0)).cast("int") for c in WEATHER_VALUE_COLUMNS})
            .drop("_airport", "_slot", "_events", "_active")
        )
    return out


def event_weather_columns(
    flights: DataFrame, localized_events: DataFrame, bucket_minutes: int = 360
) -> DataFrame:
    """``id`` and the 16 event-weather columns per flight."""
    narrow = flights.select("id", "origin", "dest", "fl_date_crs_dep_time", "fl_date_crs_arr_time")
    return add_event_weather(narrow, localized_events, bucket_minutes).select("id", *EVENT_COLUMNS)


def add_daily_weather(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """``flights`` plus conditions and weather class at both ends from the daily city weather.

    Both ends must have a daily row; otherwise all four columns are ``Unknown``.
    Repeated daily rows are copies and count once. Two left joins on
    (city, date); the daily table is one row per key, so rows are preserved.
    """
    d = daily.dropDuplicates(["city", "date"]).select("city", "date", "conditions")
    o = d.select(F.col("city").alias("_oc"), F.col("date").alias("_od"), F.col("conditions").alias("_cond_o"),
                 F.lit(True).alias("_hit_o"))
    de = d.select(F.col("city").alias("_dc"), F.col("date").alias("_dd"), F.col("conditions").alias("_cond_d"),
                  F.lit(True).alias("_hit_d"))
    j = flights.join(o, (F.col("origin_city_name") == o._oc) & (F.col("fl_date") == o._od), "left").join(
        de, (F.col("dest_city_name") == de._dc) & (F.col("fl_date") == de._dd), "left"
    )
    both = F.col("_hit_o").isNotNull() & F.col("_hit_d").isNotNull()
    unknown = F.lit("Unknown")
    out = j.withColumns(
        {
            "conditions_origin": F.when(both, F.col("_cond_o")).otherwise(unknown),
            "conditions_dest": F.when(both, F.col("_cond_d")).otherwise(unknown),
            "weather_origin": F.when(both, weather_class("_cond_o")).otherwise(unknown),
            "weather_dest": F.when(both, weather_class("_cond_d")).otherwise(unknown),
        }
    )
    return out.drop("_oc", "_od", "_cond_o", "_hit_o", "_dc", "_dd", "_cond_d", "_hit_d")


DAILY_COLUMNS = ["conditions_origin", "conditions_dest", "weather_origin", "weather_dest"]


def daily_weather_columns(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """``id``, conditions and weather class at both ends (see ``add_daily_weather``)."""
    narrow = flights.select("id", "origin_city_name", "dest_city_name", "fl_date")
    return add_daily_weather(narrow, daily).select("id", *DAILY_COLUMNS)


def delays_by_class(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """Two rows per flight (side, weather, v): departure delay at the origin and arrival delay at the destination."""
    narrow = flights.select("origin_city_name", "dest_city_name", "fl_date", "dep_delay", "arr_delay")
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"weather_{side}").alias("weather"), F.col(delay).alias("v"))
        for side, delay in (("origin", "dep_delay"), ("dest", "arr_delay"))
    ])
    return add_daily_weather(narrow, daily).select(F.explode(sides).alias("_s")).select("_s.*")


def parse_responses(responses: DataFrame) -> DataFrame:
    """The day's conditions text of each stored response; NULL for failed or bad answers."""
    return responses.select(
        "place", "date", "fetched_at", first_day_conditions("body").alias("conditions")
    )


def needed_city_days(flights: DataFrame) -> DataFrame:
    """Distinct (city, date) over both ends of the flights."""
    ends = flights.select(
        F.explode(F.array("origin_city_name", "dest_city_name")).alias("city"),
        F.col("fl_date").alias("date"),
    )
    return ends.filter(F.col("city").isNotNull() & F.col("date").isNotNull()).distinct()


def refresh_daily_weather(
    flights: DataFrame, daily: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge the daily table with usable responses for needed keys it lacks.

    Returns ``(merged, still_missing)``: ``merged`` has one row per (city, date)
    with ``from_response``; ``still_missing`` lists needed keys with no usable
    response. Among usable responses for a key the latest ``fetched_at`` wins,
    ties to the smaller conditions text.
    """
    have = daily.dropDuplicates(["city", "date"]).select(
        "city", "date", "conditions", F.lit(False).alias("from_response")
    )
    need = needed_city_days(flights)
    missing = need.join(have.select("city", "date"), ["city", "date"], "left_anti")
    parsed = parse_responses(responses).filter(F.col("conditions").isNotNull())
    usable = parsed.select(
        F.col("place").alias("city"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        F.col("date").alias("_date_text"),
        "fetched_at",
        "conditions",
    ).filter(F.date_format("date", "yyyy-MM-dd") == F.col("_date_text"))
    # Latest fetch first, then the smaller text: the minimum of (-age, conditions).
    age = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("fetched_at")
    )
    best = (
        usable.groupBy("city", "date")
        .agg(F.min(F.struct((F.lit(0) - age).alias("k"), F.col("conditions"))).alias("_best"))
        .select("city", "date", F.col("_best.conditions").alias("conditions"))
    )
    filled = missing.join(best, ["city", "date"], "inner").select(
        "city", "date", "conditions", F.lit(True).alias("from_response")
    )
    still = missing.join(best.select("city", "date"), ["city", "date"], "left_anti")
    return have.unionByName(filled), still
