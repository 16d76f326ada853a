"""Weather jobs: event and daily enrichment, cache refresh, and delay by weather severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators import weather
from delaylab.plans import inputs
from delaylab.session import new_run_dir
from delaylab.sources import tables


def localize_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in local wall time with seven type flags and a severity rank, one per event."""
    return inputs.events(spark, data_dir)


def enrich_weather_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per curated flight, 16 event columns: type flags and severity at origin and destination.

    Writes the curated flights with these columns to ``out_path``, or to a new folder, and reads them from there.
    """
    enriched = weather.add_event_weather(inputs.curated(spark, data_dir), inputs.events(spark, data_dir))
    path = out_path or new_run_dir(spark, "enriched_flights")
    tables.write_table(enriched, path)
    return spark.read.parquet(path).select("id", *weather.EVENT_COLUMNS)


def enrich_daily_weather(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per curated flight, conditions and weather class at both ends from daily city weather.

    Writes the curated flights with these columns to ``out_path``, or to a new folder, and reads them from there.
    """
    enriched = weather.add_daily_weather(inputs.curated(spark, data_dir), inputs.raw(spark, data_dir, "daily_weather"))
    path = out_path or new_run_dir(spark, "daily_enriched_flights")
    tables.write_table(enriched, path)
    return spark.read.parquet(path).select("id", *weather.DAILY_COLUMNS)


def parse_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions text extracted from every stored weather-service response."""
    return weather.parse_responses(inputs.raw(spark, data_dir, "weather_responses"))


def refresh_daily_weather_cache(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily weather merged with usable stored responses for the city-days flights need.

    Writes ``daily_weather`` and ``missing``, the needed city-days that are still
    without weather, under ``out_path`` or a new folder. A rerun rebuilds the same
    tables with no repeats; ``out_path`` must not hold the input.
    """
    merged, still_missing = weather.refresh_daily_weather(
        inputs.curated(spark, data_dir),
        inputs.raw(spark, data_dir, "daily_weather"),
        inputs.raw(spark, data_dir, "weather_responses"),
    )
    path = out_path or new_run_dir(spark, "daily_weather")
    tables.write_table(merged, f"{path}/daily_weather")
    tables.write_table(still_missing, f"{path}/missing")
    return spark.read.parquet(f"{path}/daily_weather")


def missing_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed city-days that neither the daily table nor a usable response covers."""
    _merged, still = weather.refresh_daily_weather(
        inputs.curated(spark, data_dir),
        inputs.raw(spark, data_dir, "daily_weather"),
        inputs.raw(spark, data_dir, "weather_responses"),
    )
    return still


def weather_severity_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median arrival delay of cleaned flights per origin severity rank."""
    narrow = inputs.cleaned(spark, data_dir).select(
        "origin", "dest", "fl_date_crs_dep_time", "fl_date_crs_arr_time", "arr_delay"
    )
    # The narrow rows feed the key sets and the join back; persist them once.
    j = weather.add_event_weather(narrow.persist(), inputs.events(spark, data_dir))
    return j.groupBy("severity_o").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        F.median("arr_delay").alias("median_arr_delay"),
    )
