"""Session helpers: a local session for tests and a shared work folder.

Jobs that write intermediate tables (curated flights, splits, saved models)
put them under the folder the cluster names in ``spark.checkpoint.dir``.
The library never invents a machine-local folder: on a cluster that setting
must point at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "delaylab", cores: int = 8) -> SparkSession:
    """A local session with the settings this library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext. Raises when
    neither is set, so that no job silently writes to local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/delaylab/{job}/{uuid.uuid4().hex}"
