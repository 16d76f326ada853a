"""Streaming enrichment and scoring with exactly-once output.

Flights arrive as parquet files. Each micro-batch is enriched or scored with
static tables (weather events, a saved model) inside ``foreachBatch`` and
written to a folder named by the batch id with overwrite, so a batch that is
replayed after a stop rewrites its own folder instead of adding rows. The
checkpoint records which files each batch read. Repeated flight ids across
batches are dropped by streaming deduplication, whose state is kept in the
checkpoint as well; late rows need no watermark because nothing is windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators import linear, weather
from delaylab.plans import inputs
from delaylab.session import new_run_dir
from delaylab.sources import schemas, tables
from delaylab.sources.schemas import SUBMISSION_KEYS


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` in ``folder`` as a stream: ``name.parquet`` or ``name-<part>.parquet``, each a file or a folder of files.

    Without ``files_per_batch`` a batch takes all files that are there.
    """
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}-*.parquet}}")


def _batch_writer(sink: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several joins; persist it so its rows are computed once.
        batch.persist()
        try:
            transform(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_to_end(stream_writer) -> None:
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def enrich_stream(
    spark: SparkSession, source_dir: str, events: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None
):
    """Start (and finish) the enrichment stream: curated columns and event weather, one row per distinct flight id in ``sink``."""
    raw = read_stream(spark, source_dir, "flights", files_per_batch)
    typed = tables.curate_flights(raw, dedupe=False).flights.dropDuplicates(["id"])
    localized = events.cache()

    def enrich(batch: DataFrame) -> DataFrame:
        return weather.add_event_weather(batch, localized)

    # The ids seen so far are kept on disk rather than in memory.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        run_to_end(typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink, enrich)))
    finally:
        spark.conf.set(STATE_STORE, before)
        localized.unpersist()


def stream_enrich_weather_events(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The 16 event-weather columns per distinct flight id, computed over flights read as a stream.

    Called again with the same ``run_dir`` it goes on where the last run stopped.
    """
    run = run_dir or new_run_dir(spark, "stream_enrich")
    enrich_stream(spark, data_dir, inputs.events(spark, data_dir), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink").select("id", *weather.EVENT_COLUMNS)


def score_stream(spark: SparkSession, source_dir: str, model: linear.LinearModel, sink: str, checkpoint: str):
    """Start (and finish) the scoring stream, appending each batch's submission rows to ``sink``."""
    raw = read_stream(spark, source_dir, "flights_to_score")
    typed = tables.with_schedule_timestamps(raw.select(*tables._typed_flight_columns(raw)))

    def score(batch: DataFrame) -> DataFrame:
        return model.predict(batch, SUBMISSION_KEYS).select(*SUBMISSION_KEYS, "predicted_delay")

    run_to_end(typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink, score)))


def stream_score_schedules(
    spark: SparkSession, data_dir: str, model_path: str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Submission rows for flights to score read as a stream, with a saved final model held static.

    Without ``model_path`` the last final model trained on ``data_dir`` is taken. Called
    again with the same ``run_dir`` it goes on where the last run stopped.
    """
    from delaylab.plans.models import saved_final_model

    model_path = model_path or saved_final_model(spark, data_dir)
    model = linear.LinearModel.load(spark, model_path, events=inputs.events(spark, data_dir).cache())
    run = run_dir or new_run_dir(spark, "stream_score")
    score_stream(spark, data_dir, model, f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink").select(*SUBMISSION_KEYS, "predicted_delay")
