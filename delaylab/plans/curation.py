"""Curation jobs: ingest, clean, split and audit flights, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators import prepare
from delaylab.plans import inputs
from delaylab.session import new_run_dir
from delaylab.sources import tables


def write_curated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Curate raw flights and write ``flights`` and ``quarantine`` tables; returns their paths."""
    out = out_dir or new_run_dir(spark, "curated")
    cur = tables.curate_flights(tables.read_table(spark, data_dir, "flights"))
    tables.write_table(cur.flights, f"{out}/flights")
    tables.write_table(cur.quarantine, f"{out}/quarantine")
    return {"flights": f"{out}/flights", "quarantine": f"{out}/quarantine"}


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated flights: declared schema, NaN as NULL, one row per id, scheduled timestamps.

    Written to the work folder and read back, which cuts the lineage for
    every job that builds on it.
    """
    paths = write_curated(spark, data_dir)
    return spark.read.parquet(paths["flights"])


def write_splits(spark: SparkSession, curated: DataFrame, out_dir: str | None = None) -> dict[str, str]:
    """Write the train and test splits with all curated columns; returns their paths."""
    out = out_dir or new_run_dir(spark, "splits")
    labelled = prepare.with_split(curated)
    labelled.write.mode("overwrite").partitionBy("split").parquet(out)
    return {"train": f"{out}/split=train", "test": f"{out}/split=test"}


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and ``split`` ('train' or 'test') per curated flight, by a stable hash of the id.

    Also writes both split tables (all curated columns) to the work folder, and
    raises if they are not disjoint, complete and unchanged.
    """
    curated = inputs.curated(spark, data_dir)
    paths = write_splits(spark, curated)
    prepare.require_sound_split(prepare.audit_split(curated, spark.read.parquet(paths["train"]), spark.read.parquet(paths["test"])))
    train = spark.read.parquet(paths["train"]).select("id", F.lit("train").alias("split"))
    test = spark.read.parquet(paths["test"]).select("id", F.lit("test").alias("split"))
    return train.unionByName(test)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking the written splits: disjoint, complete and unchanged."""
    curated = inputs.curated(spark, data_dir)
    paths = write_splits(spark, curated)
    train = spark.read.parquet(paths["train"])
    test = spark.read.parquet(paths["test"])
    return prepare.audit_split(curated, train, test)


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated flights with all eleven operational columns present, sparse columns dropped."""
    return inputs.cleaned(spark, data_dir)


def clean_late_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of flights that arrived late."""
    return prepare.late_only(inputs.cleaned(spark, data_dir))


def trim_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and ``arr_delay`` of cleaned flights below three sample deviations of the delay."""
    return prepare.trim_upper_outliers(inputs.cleaned(spark, data_dir).select("id", "arr_delay"))


def sample_flights(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` cleaned flights, uniform without replacement, repeatable per seed."""
    return prepare.sample_exact(inputs.cleaned(spark, data_dir).select("id", "arr_delay"), n, seed)
