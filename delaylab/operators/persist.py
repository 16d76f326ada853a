"""Saving and loading fitted state with Spark writers.

Parameters go to a one-row JSON text file; lookup tables to parquet. Both
are written through the session, so they land on the cluster's storage.

Saved models are listed in a table under the work folder, so that jobs find the
last model trained on a data folder.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.session import work_root


def save_params(spark: SparkSession, params: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(params),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def load_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _list_path(spark: SparkSession) -> str:
    return f"{work_root(spark)}/delaylab/saved_models"


def list_model(spark: SparkSession, name: str, data_dir: str, path: str) -> None:
    """Note that the model ``name``, trained on ``data_dir``, was saved at ``path``."""
    row = spark.createDataFrame([(name, data_dir, path)], "name string, data_dir string, path string")
    row.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_list_path(spark))


def last_model(spark: SparkSession, name: str, data_dir: str) -> str | None:
    """Where the last model ``name`` trained on ``data_dir`` was saved, or None if there is none."""
    try:
        saved = spark.read.parquet(_list_path(spark))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = saved.where((F.col("name") == name) & (F.col("data_dir") == data_dir)).agg(F.max_by("path", "saved_at")).first()
    return row[0]
