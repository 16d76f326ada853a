"""Feature jobs: per-flight derived fields and encoders fitted on the train split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions import columns as C
from delaylab.operators import encoders, prepare, stats, transforms
from delaylab.operators import features as fx
from delaylab.plans import inputs
from delaylab.sources import schemas, tables


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal scheduled hours, month, day, hour, three haul binnings and rounded take-off hour."""
    f = inputs.curated(spark, data_dir)
    return f.select(
        "id",
        C.decimal_hours("crs_dep_time").alias("crs_dep_time_hours"),
        C.decimal_hours("crs_arr_time").alias("crs_arr_time_hours"),
        F.month("fl_date").alias("month"),
        F.dayofmonth("fl_date").alias("day"),
        C.hour_of("crs_dep_time").alias("hour"),
        C.haul_code("crs_elapsed_time").alias("haul"),
        C.haul_class("crs_elapsed_time").alias("haul_class"),
        C.haul_band("crs_elapsed_time").alias("haul_band"),
        C.takeoff_hour("wheels_off").alias("takeoff_hour"),
    )


def place_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names without twin-city parts, origin and destination state, and the route label."""
    f = inputs.curated(spark, data_dir)
    return f.select(
        "id",
        C.deslash("origin_city_name").alias("origin_place"),
        C.deslash("dest_city_name").alias("dest_place"),
        C.state_of("origin_city_name").alias("origin_state"),
        C.state_of("dest_city_name").alias("dest_state"),
        C.route_label("origin_city_name", "dest_city_name").alias("route_label"),
    )


ENCODED_COLUMNS = ["op_unique_carrier", "origin_city_name", "dest_city_name", "origin_airport_id", "dest_airport_id"]


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training values of the encoded columns that never occur in the flights to score."""
    scoring = tables.flights_for_scoring(spark, data_dir)
    return encoders.missing_categories(inputs.cleaned_train(spark, data_dir), scoring, ENCODED_COLUMNS)


def target_encode_key(spark: SparkSession, data_dir: str, key: str = "origin") -> DataFrame:
    """Training statistics of arrival delay for one key, with fallbacks, on every cleaned flight."""
    model = encoders.GroupStatsEncoder([key]).fit(inputs.cleaned_train(spark, data_dir))
    return model.transform(inputs.cleaned(spark, data_dir).select("id", key)).select("id", *model.column_names())


def target_encode_many_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 70 target-encoding columns over 14 keys, fitted in one pass on the train split."""
    from delaylab.plans.models import STAT_KEYS, _statistics_pipeline

    pipe = _statistics_pipeline(spark, data_dir).fit(inputs.cleaned_train(spark, data_dir))
    model = pipe.steps[-1]
    return pipe.transform(inputs.cleaned(spark, data_dir)).select("id", *model.column_names())


def route_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean delay of the 100 busiest routes, a flag, and the global mean elsewhere."""
    model = encoders.RouteMeanEncoder(["origin", "dest"], 100).fit(inputs.cleaned_train(spark, data_dir))
    return model.transform(inputs.cleaned(spark, data_dir).select("id", "origin", "dest")).select(
        "id", model.name, model.flag
    )


def airport_traffic_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training departures from the origin and arrivals at the destination; 0 when unseen."""
    model = encoders.TrafficEncoder().fit(inputs.cleaned_train(spark, data_dir))
    return model.transform(inputs.cleaned(spark, data_dir).select("id", "origin", "dest")).select(
        "id", "outbound_flights", "inbound_flights"
    )


def in_sample_group_stats(spark: SparkSession, data_dir: str, key: str = "op_unique_carrier") -> DataFrame:
    """Each cleaned flight's own group statistics of arrival delay, own label included."""
    return encoders.in_sample_group_stats(inputs.cleaned(spark, data_dir), key)


ONE_HOT_COLUMNS = ["op_unique_carrier", "origin_city_name", "dest_city_name", "origin_airport_id",
                   "dest_airport_id", "month", "day", "hour", "haul"]


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 columns per training value of carrier, cities, airports, month, day, hour and haul."""
    from delaylab.operators.features import ScheduleParts

    parts = ScheduleParts()
    train = parts.transform(inputs.cleaned_train(spark, data_dir))
    model = encoders.OneHotEncoder(ONE_HOT_COLUMNS).fit(train)
    return model.transform(parts.transform(inputs.cleaned(spark, data_dir)), ["id"])


def city_pair_one_hot(spark: SparkSession, data_dir: str, top_k: int = 500) -> DataFrame:
    """0/1 columns for the 500 commonest training city pairs and ``route_label_Other``."""
    lab = C.route_label("origin_city_name", "dest_city_name").alias("route_label")
    train = inputs.cleaned_train(spark, data_dir).select(lab)
    model = encoders.OneHotEncoder(["route_label"], {"route_label": top_k}).fit(train)
    return model.transform(inputs.cleaned(spark, data_dir).select("id", lab), ["id"])


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled duration and distance standardised with train-split mean and population std."""
    cols = ["crs_elapsed_time", "distance"]
    sc = transforms.fit_scaler(inputs.cleaned_train(spark, data_dir), cols)
    return inputs.cleaned(spark, data_dir).select("id", *[sc.column(c).alias(f"{c}_z") for c in cols])


def time_polynomials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Powers 1 to 6 of standardised decimal scheduled departure and arrival hours."""
    model = transforms.fit_time_polynomials(inputs.cleaned_train(spark, data_dir), 6, True)
    rows = transforms.with_decimal_hours(inputs.cleaned(spark, data_dir))
    return rows.select("id", *model.columns())


def yeo_johnson_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda of train-split arrival delay, with psi mean and std."""
    m = transforms.fit_yeo_johnson(inputs.cleaned_train(spark, data_dir), "arr_delay")
    return spark.createDataFrame(
        [(m.lam, m.psi_mean, m.psi_std, m.n)], "lambda double, psi_mean double, psi_std double, n bigint"
    )


def yeo_johnson_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay through the fitted transform and back to minutes."""
    m = transforms.fit_yeo_johnson(inputs.cleaned_train(spark, data_dir), "arr_delay")
    rows = inputs.cleaned(spark, data_dir).select("id", m.forward(F.col("arr_delay")).alias("arr_delay_yj"))
    return rows.withColumn("arr_delay_back", m.inverse(F.col("arr_delay_yj")))


PCA_COLUMNS = ["crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance", "dep_time", "dep_delay",
               "taxi_out", "wheels_off", "wheels_on", "taxi_in", "arr_time", "arr_delay",
               "actual_elapsed_time", "air_time"]


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance ratio and running total per principal component of 14 flight columns."""
    m = transforms.fit_pca(inputs.cleaned(spark, data_dir), PCA_COLUMNS)
    ratios = m.ratios()
    rows = [(i + 1, float(r), float(ratios[: i + 1].sum())) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, cumulative_ratio double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned flight on the first six principal components (centred, signs fixed)."""
    rows = inputs.cleaned(spark, data_dir)
    m = transforms.fit_pca(rows, PCA_COLUMNS)
    return rows.select("id", *m.projection_columns(6))


# Numbers that name something: they have no order to correlate with.
NUMBERED_NAMES = ["id", "mkt_carrier_fl_num", "op_carrier_fl_num", "origin_airport_id", "dest_airport_id"]


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every numeric feature known before departure with arrival delay, on training and on test flights.

    The features are all numeric columns of the schedule, its parts, the weather at both
    ends, airport traffic and the training statistics of 14 keys. A feature whose
    correlation holds on test flights too is worth a place in a model.
    """
    from delaylab.plans.models import STAT_KEYS

    known = [f.name for f in schemas.RAW_FLIGHTS_TO_SCORE.fields]
    rows = inputs.cleaned(spark, data_dir).select("id", "arr_delay", "fl_date_crs_dep_time", "fl_date_crs_arr_time", *known).persist()
    steps = [
        fx.ScheduleParts(), fx.EventWeather(inputs.events(spark, data_dir)), fx.DailyWeather(inputs.raw(spark, data_dir, "daily_weather")),
        fx.traffic(), fx.group_stats(STAT_KEYS),
    ]
    features = prepare.with_split(fx.FeaturePipeline(steps).fit(prepare.train_rows(rows)).transform(rows))
    names = fx.numeric_columns(features, [*NUMBERED_NAMES, "arr_delay"])
    found = stats.label_correlations(features, names, "arr_delay", "split").groupBy("column").pivot("split", ["train", "test"]).agg(
        F.first("n").alias("n"), F.first("r").alias("r")
    )
    listed = spark.createDataFrame([(n,) for n in names], "column string")
    return listed.join(F.broadcast(found), "column", "left").select(
        F.col("column").alias("feature"), F.coalesce("train_n", F.lit(0)).alias("n_train"), F.col("train_r").alias("r_train"),
        F.coalesce("test_n", F.lit(0)).alias("n_test"), F.col("test_r").alias("r_test"),
    )
