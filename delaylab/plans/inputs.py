"""Shared inputs of the jobs: curated, cleaned and split flights, localised events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylab.operators import prepare, weather
from delaylab.sources import tables

# What delay models are made from: the schedule, the plane and the label.
MODEL_COLUMNS = [
    "id", "fl_date", "fl_date_crs_dep_time", "fl_date_crs_arr_time", "op_unique_carrier", "tail_num",
    "origin", "dest", "origin_airport_id", "dest_airport_id", "origin_city_name", "dest_city_name",
    "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance", "arr_delay",
]


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.curated_flights(spark, data_dir)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clean_training(curated(spark, data_dir))


def cleaned_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.train_rows(cleaned(spark, data_dir))


def cleaned_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.test_rows(cleaned(spark, data_dir))


def cleaned_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of one persisted cleaned table.

    Model jobs read the rows several times (feature fits, the Gram pass,
    prediction); persisting once (memory, spilling to disk) saves repeating
    the scan and the dedupe shuffle each time. Only ``MODEL_COLUMNS`` are kept.
    """
    rows = cleaned(spark, data_dir).select(*MODEL_COLUMNS).persist()
    return prepare.train_rows(rows), prepare.test_rows(rows)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.localize_events(tables.read_table(spark, data_dir, "weather_events"))


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)
