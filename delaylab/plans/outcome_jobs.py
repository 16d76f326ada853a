"""Probabilities of a flight's outcome: whether it is cancelled, and what mainly delays it.

Both are multinomial logistic regressions on the schedule and on the weather
events at both ends, so they can be applied before departure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.columns import hour_of
from delaylab.operators import prepare, weather
from delaylab.operators.weather import EVENT_COLUMNS
from delaylab.plans import inputs
from delaylab.session import new_run_dir
from delaylab.sources import tables

CATEGORIES = ["op_unique_carrier", "origin", "dest", "month", "hour"]
NUMBERS = ["distance", "crs_elapsed_time"] + EVENT_COLUMNS
# Strong enough that hundreds of rare airports don't overfit.
PENALTY = 0.1
# In the order that decides ties.
CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]
# Share of each probability that is spread evenly, so that none is 0 or 1.
_SPREAD = 1e-6


def _features(spark: SparkSession, data_dir: str, flights: DataFrame, label: Column) -> DataFrame:
    """id, label and features; a missing duration counts as 0 and is flagged."""
    rows = flights.withColumns({"label": label.cast("double"), "month": F.month("fl_date"), "hour": hour_of("crs_dep_time")})
    narrow = rows.select("id", "label", *CATEGORIES, "distance", "crs_elapsed_time", "fl_date_crs_dep_time", "fl_date_crs_arr_time")
    known = weather.add_event_weather(narrow, inputs.events(spark, data_dir))
    return known.select(
        "id", "label", *[F.col(c).cast("string").alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
        F.col("crs_elapsed_time").isNull().cast("double").alias("no_duration"),
    )


def _fit(train: DataFrame) -> PipelineModel:
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "no_duration", *flags], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=PENALTY),
    ]).fit(train)


def _probabilities(spark: SparkSession, rows: DataFrame, classes: int, path: str) -> DataFrame:
    """Test rows with their probabilities ``p``, by a model fitted on the train rows and saved to ``path``."""
    rows = rows.persist()
    _fit(prepare.train_rows(rows)).save(path)
    scored = PipelineModel.load(path).transform(prepare.test_rows(rows))
    given = vector_to_array("probability")
    # Classes above the highest in the train split have no entry.
    p = [(1 - _SPREAD) * F.coalesce(F.get(given, F.lit(k)), F.lit(0.0)) + _SPREAD / classes for k in range(classes)]
    return scored.select("id", F.col("label").cast("int").alias("label"), F.array(*p).alias("p"))


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each flight of the test split is cancelled.

    Training rows keep their real frequency, so the probabilities are calibrated.
    The model is saved, with its areas under the precision-recall and ROC curves,
    log loss and squared error on the test split beside it.
    """
    path = new_run_dir(spark, "cancellation_model")
    rows = _features(spark, data_dir, inputs.curated(spark, data_dir), F.col("cancelled"))
    found = _probabilities(spark, rows, 2, f"{path}/model").select("id", F.col("label").alias("cancelled"), F.col("p")[1].alias("p_cancelled"))
    tables.write_table(found, f"{path}/predictions")
    found = spark.read.parquet(f"{path}/predictions")
    areas = {
        name: BinaryClassificationEvaluator(rawPredictionCol="p_cancelled", labelCol="cancelled", metricName=name).evaluate(found)
        for name in ("areaUnderPR", "areaUnderROC")
    }
    scores = found.agg(
        F.count("*").alias("flights"), F.sum("cancelled").alias("cancelled"),
        F.avg(-F.log(F.when(F.col("cancelled") == 1, F.col("p_cancelled")).otherwise(1 - F.col("p_cancelled")))).alias("log_loss"),
        F.avg(F.pow(F.col("cancelled") - F.col("p_cancelled"), 2)).alias("squared_error"),
        *[F.lit(float(area)).alias(name) for name, area in areas.items()],
    )
    tables.write_table(scores, f"{path}/scores")
    return found


def main_cause() -> Column:
    """Place in CAUSES of the cause with the most minutes, the earlier of equal ones; null without any."""
    minutes = F.array(*[F.coalesce(F.col(f"{c}_delay"), F.lit(0.0)) for c in CAUSES])
    return F.when(F.array_max(minutes) > 0, F.array_position(minutes, F.array_max(minutes)) - 1)


def delay_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main cause of each delayed flight of the test split, and the probability of each cause.

    The model is saved, with a table per cause beside it: how often it was the
    main one, how often it was the likeliest, how often both, and its squared error.
    """
    path = new_run_dir(spark, "delay_cause_model")
    delayed = inputs.curated(spark, data_dir).withColumn("_cause", main_cause()).where("_cause is not null")
    rows = _features(spark, data_dir, delayed, F.col("_cause"))
    tables.write_table(_probabilities(spark, rows, len(CAUSES), f"{path}/model"), f"{path}/predictions")
    found = spark.read.parquet(f"{path}/predictions")
    likeliest = F.array_position("p", F.array_max("p")) - 1
    each = found.select("label", likeliest.alias("likeliest"), F.posexplode("p").alias("k", "p"))
    hit, named = F.col("label") == F.col("k"), F.col("likeliest") == F.col("k")
    scores = each.groupBy(F.array(*map(F.lit, CAUSES))[F.col("k")].alias("cause")).agg(
        F.count_if(hit).alias("flights"), F.count_if(named).alias("named"), F.count_if(hit & named).alias("named_rightly"),
        F.avg(F.pow(hit.cast("int") - F.col("p"), 2)).alias("squared_error"),
    )
    tables.write_table(scores, f"{path}/scores")
    return found.select(
        "id", F.array(*map(F.lit, CAUSES))[F.col("label")].alias("cause"), *[F.col("p")[k].alias(f"p_{c}") for k, c in enumerate(CAUSES)]
    )
