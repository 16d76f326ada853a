"""Streaming enrichment and scoring: restart from the checkpoint without loss or repeats."""

from pyspark.sql import functions as F

from delaylab.plans import inputs
from delaylab.session import new_run_dir
from delaylab.streaming import jobs


def test_enrich_stream_restart_keeps_one_row_per_id(spark, small_dir):
    run = new_run_dir(spark, "test_stream")
    src, sink, ckpt = f"{run}/src", f"{run}/sink", f"{run}/ckpt"
    raw = spark.read.parquet(f"{small_dir}/flights.parquet")
    first = raw.filter(F.col("id") % 2 == 0)
    # The second file repeats some ids of the first and brings the rest.
    second = raw.filter((F.col("id") % 2 == 1) | (F.col("id") % 10 == 0))
    first.coalesce(1).write.parquet(f"{run}/a")
    second.coalesce(1).write.parquet(f"{run}/b")
    events = inputs.events(spark, small_dir)
    _move_named(spark, f"{run}/a", src, "flights-1.parquet")
    jobs.enrich_stream(spark, src, events, sink, ckpt)
    n1 = spark.read.parquet(sink).count()
    _move_named(spark, f"{run}/b", src, "flights-2.parquet")
    jobs.enrich_stream(spark, src, events, sink, ckpt)  # restart from the same checkpoint
    out = spark.read.parquet(sink)
    ids = raw.select("id").distinct().count()
    assert n1 == first.select("id").distinct().count()
    assert out.count() == ids == out.select("id").distinct().count()
    # Rerunning with nothing new adds nothing.
    jobs.enrich_stream(spark, src, events, sink, ckpt)
    assert spark.read.parquet(sink).count() == ids


def _move_named(spark, folder, dest, name):
    """Copy the single parquet part of ``folder`` to ``dest/name`` with the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().endswith(".parquet")][0]
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, jvm.org.apache.hadoop.fs.Path(f"{dest}/{name}"), False, conf)
