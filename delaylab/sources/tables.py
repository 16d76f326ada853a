"""Readers, curation and writers.

``read_table`` reads a raw table with its declared schema (parquet or CSV).
``curate_flights`` is the ingest step: typed, NaN-free, one row per id, with
the two scheduled timestamps. Rows whose date text does not parse are split
off into a quarantine frame instead of being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylab.functions.columns import clock_timestamp, date_prefix, nan_to_null
from delaylab.operators.sizing import DEFAULT_BROADCAST_ROWS, is_small
from delaylab.sources import schemas


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one raw table with its declared schema; no inference."""
    schema = schemas.RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(path)
    return reader.parquet(path)


def _typed_flight_columns(df: DataFrame) -> list:
    """NaN to NULL in doubles, ``fl_date`` text to a date, the rest unchanged."""
    out = []
    for f in df.schema.fields:
        if f.name == "fl_date":
            out.append(date_prefix("fl_date").alias("fl_date"))
        elif isinstance(f.dataType, T.DoubleType):
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def with_schedule_timestamps(df: DataFrame) -> DataFrame:
    """Add ``fl_date_crs_dep_time`` and ``fl_date_crs_arr_time`` (both on ``fl_date``)."""
    return df.withColumns(
        {
            "fl_date_crs_dep_time": clock_timestamp("fl_date", "crs_dep_time"),
            "fl_date_crs_arr_time": clock_timestamp("fl_date", "crs_arr_time"),
        }
    )


def one_row_per_id(rows: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``rows`` without repeats of an id; rows with a NULL id count as repeats of each other.

    In a table of more than ``max_rows`` rows only the ids are shuffled, to find those that
    repeat. If these are few, whole rows are shuffled for them alone. Smaller tables
    are shuffled whole, which also spreads a table kept in one file over all tasks.
    """
    ids = rows.select(F.col("id").alias("_repeated"))
    if not is_small(ids, max_rows):
        repeated = ids.groupBy("_repeated").count().where("count > 1").select("_repeated").persist()
        if is_small(repeated, max_rows):
            same = F.col("id").eqNullSafe(F.col("_repeated"))
            again = rows.join(F.broadcast(repeated), same, "left_semi")
            return rows.join(F.broadcast(repeated), same, "left_anti").union(again.dropDuplicates(["id"]))
    # Hash-partition by id first: the dedupe then needs no further shuffle and
    # runs in parallel after the exchange, with no useless map-side partial
    # aggregate (ids are nearly unique).
    return rows.repartition("id").dropDuplicates(["id"])


@dataclass
class Curated:
    """Result of curation: the clean table and the rows set aside."""

    flights: DataFrame
    quarantine: DataFrame


def curate_flights(raw: DataFrame, dedupe: bool = True) -> Curated:
    """Typed, NaN-free flights keyed by ``id`` with decoded scheduled timestamps.

    Exact repeated rows collapse to one (``dedupe``, see ``one_row_per_id``). Rows
    whose date text does not parse go to ``quarantine`` with the raw text kept.
    """
    typed = raw.select(*_typed_flight_columns(raw), F.col("fl_date").alias("_fl_date_text"))
    good = typed.filter(F.col("fl_date").isNotNull()).drop("_fl_date_text")
    bad = typed.filter(F.col("fl_date").isNull()).withColumn("fl_date", F.col("_fl_date_text")).drop(
        "_fl_date_text"
    )
    if dedupe and "id" in raw.columns:
        good = one_row_per_id(good)
    return Curated(with_schedule_timestamps(good), bad)


def curated_flights(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Curated labelled flights, computed lazily from the raw table."""
    return curate_flights(read_table(spark, data_dir, "flights", fmt)).flights


def flights_for_scoring(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Flights to score decoded like curated flights; no row dropped, repeats kept.

    Rows whose date text does not parse keep a NULL date and timestamps.
    """
    raw = read_table(spark, data_dir, "flights_to_score", fmt)
    return with_schedule_timestamps(raw.select(*_typed_flight_columns(raw)))



def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table; CSV is written with a header."""
    w = df.write.mode(mode)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)
