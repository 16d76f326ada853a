"""Model jobs: the final ridge model, its scoring and the other linear recipes.

Every job fits on the cleaned train split, picks a ridge penalty by 5-fold
cross-validation where the recipe asks for it, and returns one prediction
per cleaned test-split flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.operators import linear, metrics, persist, prepare, transforms, weather
from delaylab.operators import features as fx
from delaylab.operators.weather import EVENT_COLUMNS
from delaylab.plans import inputs
from delaylab.session import new_run_dir
from delaylab.sources import tables
from delaylab.sources.schemas import SUBMISSION_KEYS

TIME_POWERS = [f"{c}_hours_{k}" for c in ("crs_dep_time", "crs_arr_time") for k in range(1, 7)]
RAW_TIME_POWERS = [f"{c}_{k}" for c in ("crs_dep_time", "crs_arr_time") for k in range(1, 7)]
FINAL_FEATURES = ["crs_elapsed_time", "distance"] + EVENT_COLUMNS + ["origin__dest_mean"] + TIME_POWERS
SCHEDULE_NUMERIC = ["crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance"]
STAT_KEYS = [
    "conditions_origin",
    "conditions_dest",
    "weather_origin",
    "weather_dest",
    "origin_city_name",
    "dest_city_name",
    "origin_airport_id",
    "dest_airport_id",
    "day",
    "month",
    "op_unique_carrier",
    "haul",
    "tail_num",
    "hour",
]
DUMMY_COLUMNS = [
    "op_unique_carrier",
    "origin_city_name",
    "dest_city_name",
    "origin_airport_id",
    "dest_airport_id",
    "month",
    "day",
    "hour",
    "haul",
]


def stat_columns(keys=STAT_KEYS) -> list[str]:
    return [f"{k}_delay_{s}" for k in keys for s in ("mean", "median", "std", "min", "max")]


def _statistics_pipeline(spark, data_dir, keys=STAT_KEYS, fold=None) -> fx.FeaturePipeline:
    return fx.FeaturePipeline(
        [fx.ScheduleParts(), fx.DailyWeather(inputs.raw(spark, data_dir, "daily_weather")), fx.group_stats(keys, fold)]
    )


def final_pipeline(spark: SparkSession, data_dir: str) -> fx.FeaturePipeline:
    return fx.FeaturePipeline(
        [fx.EventWeather(inputs.events(spark, data_dir)), fx.route_means(100), fx.TimePolynomials(6, True)]
    )


def linear_recipes(spark: SparkSession, data_dir: str) -> dict[str, dict]:
    """The linear models by name: what ``linear.train_linear`` takes besides the training rows."""
    events = fx.EventWeather(inputs.events(spark, data_dir))
    airports = ["origin_airport_id", "dest_airport_id"]
    return {
        "distance_only": {"pipeline": fx.FeaturePipeline([]), "dense": ["distance"], "target": "clip", "alphas": None},
        "route_average": {
            "pipeline": fx.FeaturePipeline([fx.route_means(100)]), "dense": ["origin__dest_mean"],
            "fit_filter": F.col("has_origin__dest_mean") == 1,
        },
        "airport_size": {
            "pipeline": fx.FeaturePipeline([fx.traffic()]), "dense": ["outbound_flights", "inbound_flights"], "target": "yj", "alphas": None,
        },
        "time_of_day": {"pipeline": fx.FeaturePipeline([fx.TimePolynomials(6, True)]), "dense": TIME_POWERS},
        "time_of_day_transformed": {
            "pipeline": fx.FeaturePipeline([fx.TimePolynomials(6, False)]), "dense": RAW_TIME_POWERS, "target": "yj",
        },
        "weather": {"pipeline": fx.FeaturePipeline([events]), "dense": SCHEDULE_NUMERIC + EVENT_COLUMNS},
        "all_dummies": {
            "pipeline": fx.FeaturePipeline([fx.ScheduleParts(), events]), "dense": SCHEDULE_NUMERIC + EVENT_COLUMNS, "target": "clip",
            "onehot_cols": DUMMY_COLUMNS + ["route_label"], "onehot_top_k": {"route_label": 500},
        },
        "all_statistics": {"pipeline": _statistics_pipeline(spark, data_dir), "dense": SCHEDULE_NUMERIC + stat_columns()},
        "selective_linear": {
            "pipeline": fx.FeaturePipeline([fx.group_stats(airports)]), "dense": [f"{k}_delay_{s}" for k in airports for s in ("mean", "std")],
        },
        "final": {"pipeline": final_pipeline(spark, data_dir), "dense": FINAL_FEATURES},
    }


def fit_final_model(spark: SparkSession, data_dir: str, train: DataFrame | None = None) -> linear.LinearModel:
    """Ridge on the 31 final features, penalty by 5-fold CV over 10^-6..10^6."""
    if train is None:
        train, _ = inputs.cleaned_splits(spark, data_dir)
    return linear.train_linear(train, **linear_recipes(spark, data_dir)["final"])


def save_model(spark: SparkSession, data_dir: str, name: str, model: linear.LinearModel) -> str:
    """Save a model and list it as the last of its name for ``data_dir``."""
    path = new_run_dir(spark, f"{name}_model")
    model.save(spark, path)
    persist.list_model(spark, name, data_dir, path)
    return path


def saved_final_model(spark: SparkSession, data_dir: str) -> str:
    """Where the last final model trained on ``data_dir`` is. Trains and saves one only if there is none."""
    path = persist.last_model(spark, "final", data_dir)
    return path or save_model(spark, data_dir, "final", fit_final_model(spark, data_dir))


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the final model, then predict the cleaned test split.

    The test-split scores (raw, clipped and late-only R2) are written beside
    the saved model under ``scores``.
    """
    train, test = inputs.cleaned_splits(spark, data_dir)
    path = save_model(spark, data_dir, "final", fit_final_model(spark, data_dir, train))
    loaded = linear.LinearModel.load(spark, path, events=inputs.events(spark, data_dir))
    preds = loaded.predict(test, ["id", "arr_delay"])
    tables.write_table(metrics.r2_scores(preds, "arr_delay", "predicted_delay"), f"{path}/scores")
    return preds.select("id", "predicted_delay")


def score_submission(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Apply a saved final model to the flights to score: five keys and the predicted delay.

    Without ``model_path`` the last final model trained on ``data_dir`` is taken.
    Nothing is refitted on the scoring rows. The submission is written as CSV with a header.
    """
    model = linear.LinearModel.load(spark, model_path or saved_final_model(spark, data_dir), events=inputs.events(spark, data_dir))
    rows = tables.flights_for_scoring(spark, data_dir)
    out = model.predict(rows, SUBMISSION_KEYS).select(*SUBMISSION_KEYS, "predicted_delay")
    return _submitted(spark, out)


def _submitted(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write a submission as CSV with a header and return what was written."""
    path = new_run_dir(spark, "submission")
    tables.write_table(rows, path, fmt="csv")
    return spark.read.schema(rows.schema).option("header", True).csv(path)


def compare_linear_models(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Train and save the linear models (all, or those named), and score each on the same test flights.

    ``r2_target`` is the score in the space that a model was fitted in, before its
    predictions return to minutes. Flights without a prediction are not scored.
    """
    train, test = inputs.cleaned_splits(spark, data_dir)
    events, daily = inputs.events(spark, data_dir), inputs.raw(spark, data_dir, "daily_weather")
    train = weather.add_daily_weather(weather.add_event_weather(train, events), daily).persist()
    test = weather.add_daily_weather(weather.add_event_weather(test, events), daily).persist()
    rows = []
    recipes = linear_recipes(spark, data_dir)
    for name in names or recipes:
        path = save_model(spark, data_dir, name, linear.train_linear(train, **recipes[name]))
        model = linear.LinearModel.load(spark, path, events=events, daily=daily)
        rows.append({"model": "train_final_model" if name == "final" else f"{name}_model", "alpha": model.alpha, **model.scores(test)})
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        rows, "model string, alpha double, n bigint, r2_raw double, r2_clipped double, r2_late_only double, r2_target double"
    )


def submit_linear_models(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Predictions of the saved linear models (all, or those named) for the flights to score, side by side.

    They are also written as CSV with a header.

    The models are those last trained on ``data_dir``; missing ones are trained first. The
    weather is looked up once for all of them, the daily one in the table for 2020.
    """
    recipes = linear_recipes(spark, data_dir)
    paths = {name: persist.last_model(spark, name, data_dir) for name in names or recipes}
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        train, _ = inputs.cleaned_splits(spark, data_dir)
        for name in missing:
            paths[name] = save_model(spark, data_dir, name, linear.train_linear(train, **recipes[name]))
    events, daily = inputs.events(spark, data_dir), inputs.raw(spark, data_dir, "daily_weather_2020")
    rows = weather.add_daily_weather(weather.add_event_weather(tables.flights_for_scoring(spark, data_dir), events), daily)
    for name, path in paths.items():
        model = linear.LinearModel.load(spark, path, events=events, daily=daily)
        rows = model.predict(rows).drop("prediction").withColumnRenamed("predicted_delay", name)
    return _submitted(spark, rows.select(*SUBMISSION_KEYS, *paths))


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final model's features, standardised on train rows, for all cleaned flights, to train other models on."""
    prepare.require_known_before_departure(FINAL_FEATURES)
    rows = inputs.cleaned(spark, data_dir).select(
        "id", "fl_date_crs_dep_time", "fl_date_crs_arr_time", "origin", "dest", "arr_delay", *SCHEDULE_NUMERIC
    ).persist()
    fitted = final_pipeline(spark, data_dir).fit(prepare.train_rows(rows))
    features = prepare.with_split(fitted.transform(rows)).select("id", "split", "arr_delay", *FINAL_FEATURES).persist()
    scaler = transforms.fit_scaler(features.where("split = 'train'"), FINAL_FEATURES)
    path = new_run_dir(spark, "model_features")
    tables.write_table(features.select("id", "split", "arr_delay", *[scaler.column(c).alias(c) for c in FINAL_FEATURES]), path)
    features.unpersist()
    rows.unpersist()
    return spark.read.parquet(path)


def route_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The past mean delay of each flight's route for the flights to score, over all routes: the baseline to beat."""
    past = inputs.cleaned_train(spark, data_dir).select("origin", "dest", "arr_delay")
    routes = past.groupBy("origin", "dest").agg(F.avg("arr_delay").alias("_mean"))
    overall = past.agg(F.avg("arr_delay")).first()[0]
    rows = tables.flights_for_scoring(spark, data_dir).select(*SUBMISSION_KEYS)
    return rows.join(routes, ["origin", "dest"], "left").select(
        *SUBMISSION_KEYS, F.coalesce("_mean", F.lit(overall).cast("double")).alias("origin__dest_mean"),
        F.col("_mean").isNotNull().cast("int").alias("has_origin__dest_mean"),
    )


def final_model_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max held-out R2 over five folds for each of the 13 penalties."""
    model = fit_final_model(spark, data_dir)
    return spark.createDataFrame(model.cv_table)


def feature_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the final model on its standardised features; the five largest non-polynomial ones ranked."""
    model = fit_final_model(spark, data_dir)
    coef = model.coefficients()
    coef["is_polynomial"] = coef["feature"].isin(TIME_POWERS)
    plain = coef[~coef["is_polynomial"]].copy()
    plain["abs"] = plain["coefficient"].abs()
    plain = plain.sort_values(["abs", "feature"], ascending=[False, True]).head(5)
    rank = {f: i + 1 for i, f in enumerate(plain["feature"])}
    coef["top_rank"] = [rank.get(f) for f in coef["feature"]]
    intercept = {"feature": "intercept", "weight": model.fit.intercept, "coefficient": model.fit.intercept,
                 "is_polynomial": False, "top_rank": None}
    rows = [intercept] + coef.to_dict("records")
    return spark.createDataFrame(
        [(r["feature"], float(r["coefficient"]), float(r["weight"]),
          None if r["top_rank"] is None or r["top_rank"] != r["top_rank"] else int(r["top_rank"])) for r in rows],
        "feature string, coefficient double, raw_weight double, top_rank int",
    )


def _linear_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Train a linear model on the train split and predict the test split."""
    train, test = inputs.cleaned_splits(spark, data_dir)
    model = linear.train_linear(train, **linear_recipes(spark, data_dir)[name])
    return model.predict(test, ["id"]).select("id", "predicted_delay")


def route_average_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on the route's training mean, fitted on rows of the 100 busiest routes."""
    return _linear_job(spark, data_dir, "route_average")


def time_of_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on 12 powers of standardised decimal scheduled departure and arrival hours."""
    return _linear_job(spark, data_dir, "time_of_day")


def time_of_day_transformed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge of Yeo-Johnson delay on powers of the standardised raw ``hhmm`` integers."""
    return _linear_job(spark, data_dir, "time_of_day_transformed")


def weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on the 16 event-weather columns and the numeric schedule columns."""
    return _linear_job(spark, data_dir, "weather")


def all_dummies_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge of clipped delay on one-hot places, carrier, dates, hour, haul, top-500 city pairs and weather."""
    return _linear_job(spark, data_dir, "all_dummies")


def all_statistics_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on the 70 target-encoding columns (14 keys) and the numeric schedule columns."""
    return _linear_job(spark, data_dir, "all_statistics")


def selective_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on mean and deviation of delay at the origin and destination airports."""
    return _linear_job(spark, data_dir, "selective_linear")


def airport_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of Yeo-Johnson delay on origin and destination traffic, mapped back to minutes."""
    return _linear_job(spark, data_dir, "airport_size")


def distance_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of clipped delay on distance; one row of coefficients and test scores."""
    model = linear.train_linear(inputs.cleaned_train(spark, data_dir), **linear_recipes(spark, data_dir)["distance_only"])
    preds = model.predict(inputs.cleaned_test(spark, data_dir), ["id", "arr_delay"])
    scores = metrics.r2_scores(preds, "arr_delay", "predicted_delay")
    return scores.select(
        F.lit(model.fit.intercept).alias("intercept"),
        F.lit(float(model.fit.weights[0])).alias("slope"),
        "n", "r2_raw", "r2_clipped", "r2_late_only",
    )


def ridge_schedule_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients on standardised scheduled duration and distance for a fixed penalty."""
    cols = ["crs_elapsed_time", "distance"]
    train = inputs.cleaned_train(spark, data_dir)
    model = linear.train_linear(train, fx.FeaturePipeline([]), cols, "raw", [alpha])
    # Report the line on the z-scored features: the same predictions, intercept shifted.
    sc = transforms.fit_scaler(train, cols)
    w = model.fit.weights
    z_w = [float(w[k] * sc.stats[c][1]) for k, c in enumerate(cols)]
    z_b = model.fit.intercept + sum(float(w[k]) * sc.stats[c][0] for k, c in enumerate(cols))
    return spark.createDataFrame([("intercept", z_b)] + list(zip(cols, z_w)), "term string, coefficient double")


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-only training median; median absolute error and R2 on late test rows."""
    late = prepare.late_only(inputs.cleaned(spark, data_dir))
    m = prepare.train_rows(late).agg(F.median("arr_delay")).first()[0]
    test = prepare.test_rows(late).withColumn("_p", F.lit(m).cast("double"))
    return test.agg(
        F.lit(m).cast("double").alias("train_median"),
        F.count(F.lit(1)).alias("n_test"),
        F.median(F.abs(F.col("arr_delay") - F.col("_p"))).alias("median_abs_error"),
        metrics._r2(F.col("arr_delay"), F.col("_p")).alias("r2"),
    )


def score_departure_delay_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three R2 scores of predicting arrival delay by departure delay on the test split."""
    return metrics.r2_scores(inputs.cleaned_test(spark, data_dir), "arr_delay", "dep_delay")
