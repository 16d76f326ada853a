"""Helpers for narrow intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.session import new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The table outlives the executors that wrote it, so later steps neither
    recompute it nor depend on blocks kept by one machine.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_keys(rows: DataFrame, key: str, owner: str) -> DataFrame:
    """Keys held by two or more different owners, each with its smallest owner as ``hub``.

    Only a minimum and a maximum are aggregated, so a key held by a third of
    all owners is combined before the shuffle and never gathered anywhere.
    """
    return (
        rows.groupBy(key)
        .agg(F.min(owner).alias("hub"), F.max(owner).alias("last_owner"))
        .where("hub < last_owner")
        .drop("last_owner")
    )


def text_of(column: str) -> Column:
    """The text of a column, a null counting as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """What tells rows apart that share an id or have none: the id with a hash of the text. Equal rows have equal keys."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_of(text_column)).alias("text"))
