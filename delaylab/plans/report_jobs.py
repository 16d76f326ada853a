"""Exploratory reports over curated and cleaned flights, passengers and fuel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylab.functions import columns as C
from delaylab.operators import encoders, prepare, reports, weather
from delaylab.plans import inputs
from delaylab.sources.schemas import NUMERIC_MEASURES

KM_PER_MILE = 1.609344


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of 14 flight measures."""
    return reports.describe(inputs.cleaned(spark, data_dir), NUMERIC_MEASURES)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_columns`` with approximate quartiles (observed values, 0.01% rank error)."""
    return reports.describe(inputs.cleaned(spark, data_dir), NUMERIC_MEASURES, approx=True)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and approximate arrival-delay quantiles per operating carrier."""
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    g = inputs.cleaned(spark, data_dir).groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("arr_delay", probs, 10000).alias("_q"),
    )
    names = ["q25", "q50", "q75", "q90", "q99"]
    return g.select("op_unique_carrier", "flights", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per curated column, the row count and the fl_date range."""
    return reports.profile_nulls(inputs.curated(spark, data_dir))


CATEGORY_COLUMNS = ["op_unique_carrier", "mkt_carrier", "origin", "dest", "origin_city_name", "dest_city_name"]


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct non-null value of six categorical flight columns."""
    return reports.value_counts(inputs.curated(spark, data_dir), CATEGORY_COLUMNS)


def monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of arrival delay per calendar month, years pooled."""
    g = reports.group_summary(inputs.cleaned(spark, data_dir), F.month("fl_date"), "arr_delay", "month")
    return g.select("month", "flights", F.col("mean_arr_delay"), F.col("std_arr_delay"))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of late arrivals: share that left late, and share whose departure delay covers the arrival delay."""
    f = inputs.curated(spark, data_dir)
    late = F.col("arr_delay") > 0
    n = F.count_if(late)
    return f.agg(
        n.cast("long").alias("late_arrivals"),
        reports.share(F.count_if(late & (F.col("dep_delay") > 0)), n).alias("share_departed_late"),
        reports.share(F.count_if(late & (F.col("dep_delay") >= F.col("arr_delay"))), n).alias("share_departure_covers"),
    )


def delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of late departures: share arriving no later than they left, and share arriving on time."""
    f = inputs.curated(spark, data_dir)
    late = F.col("dep_delay") > 0
    n = F.count_if(late)
    return f.agg(
        n.cast("long").alias("late_departures"),
        reports.share(F.count_if(late & (F.col("arr_delay") <= F.col("dep_delay"))), n).alias("share_no_worse"),
        reports.share(F.count_if(late & (F.col("arr_delay") <= 0)), n).alias("share_on_time"),
    )


def state_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights (non-null flight number) per origin state over all curated rows."""
    f = inputs.curated(spark, data_dir)
    total = f.agg(F.count(F.lit(1)).alias("_total"))
    g = (
        f.select(C.state_of("origin_city_name").alias("state"), "mkt_carrier_fl_num")
        .filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count("mkt_carrier_fl_num").alias("flights"))
    )
    return g.crossJoin(F.broadcast(total)).select("state", "flights", (F.col("flights") / F.col("_total")).alias("share"))


def state_coverage(spark: SparkSession, data_dir: str, target: float = 0.5) -> DataFrame:
    """Fewest origin states, busiest first, whose running share reaches ``target``."""
    shares = state_traffic_share(spark, data_dir)
    r = reports.ranked(shares, [F.desc("flights"), F.asc("state")])
    from pyspark.sql.window import Window

    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Whole flights are compared, so that a half reached exactly is not missed by rounding.
    before = F.sum("flights").over(w) - F.col("flights")
    r = r.withColumns({"cumulative_share": F.sum("share").over(w), "_before": before, "_all": F.sum("flights").over(everything)})
    return r.filter(F.col("_before") < F.lit(target) * F.col("_all")).select(
        "state", "rank", "flights", "cumulative_share"
    )


def haul_takeoff_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per haul band, every take-off hour tied for the most flights."""
    f = inputs.curated(spark, data_dir).filter(F.col("crs_elapsed_time").isNotNull() & F.col("wheels_off").isNotNull())
    g = f.groupBy(
        C.haul_band("crs_elapsed_time").alias("haul_band"), C.takeoff_hour("wheels_off").alias("takeoff_hour")
    ).agg(F.count(F.lit(1)).alias("flights"))
    best = g.groupBy("haul_band").agg(F.max("flights").alias("_m"))
    return g.join(best, "haul_band").filter(F.col("flights") == F.col("_m")).drop("_m")


def airport_passenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound, inbound and total passengers per airport of the segment table."""
    p = inputs.raw(spark, data_dir, "passengers")
    out = p.groupBy(F.col("origin").alias("airport")).agg(F.sum("passengers").alias("outbound_passengers"))
    inn = p.groupBy(F.col("dest").alias("airport")).agg(F.sum("passengers").alias("inbound_passengers"))
    j = out.join(inn, "airport", "full").filter(F.col("airport").isNotNull())
    o = F.coalesce("outbound_passengers", F.lit(0.0))
    i = F.coalesce("inbound_passengers", F.lit(0.0))
    return j.select("airport", o.alias("outbound_passengers"), i.alias("inbound_passengers"), (o + i).alias("total_passengers"))


def carrier_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over calendar months of each carrier's monthly mean arrival delay."""
    f = inputs.curated(spark, data_dir).filter(F.col("arr_delay").isNotNull())
    m = f.groupBy("op_unique_carrier", F.month("fl_date").alias("month")).agg(F.avg("arr_delay").alias("d"))
    return m.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.avg("d").alias("avg_monthly_delay")
    )


def carrier_monthly_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over calendar months of each carrier's monthly distance sum."""
    f = inputs.curated(spark, data_dir)
    m = f.groupBy("op_unique_carrier", F.month("fl_date").alias("month")).agg(F.sum("distance").alias("d"))
    return m.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.avg("d").alias("avg_monthly_distance")
    )


def _flying_carriers(spark, data_dir) -> DataFrame:
    return inputs.curated(spark, data_dir).select(F.col("op_unique_carrier").alias("unique_carrier")).distinct()


def carrier_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per carrier, for carriers that fly in the flight table (semi join)."""
    p = inputs.raw(spark, data_dir, "passengers")
    kept = p.join(_flying_carriers(spark, data_dir), "unique_carrier", "left_semi")
    return kept.groupBy("unique_carrier").agg(F.sum("passengers").alias("passengers"))


def carrier_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gallons per carrier, for carriers that fly in the flight table (semi join)."""
    fuel = inputs.raw(spark, data_dir, "fuel_consumption")
    kept = fuel.join(_flying_carriers(spark, data_dir), "unique_carrier", "left_semi")
    return kept.groupBy("unique_carrier").agg(F.sum("total_gallons").alias("total_gallons"))


def _carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per carrier that flies: monthly delay and distance, mean distance, passengers and fuel."""
    months = inputs.curated(spark, data_dir).filter(F.col("op_unique_carrier").isNotNull()).groupBy(
        F.col("op_unique_carrier").alias("carrier"), F.month("fl_date").alias("month")
    ).agg(F.avg("arr_delay").alias("delay"), F.sum("distance").alias("distance"), F.count("distance").alias("flights"))
    out = months.groupBy("carrier").agg(
        F.avg("delay").alias("avg_monthly_delay"), F.avg("distance").alias("avg_monthly_distance"),
        F.try_divide(F.sum("distance"), F.sum("flights")).alias("mean_distance"),
    )
    for name, value in (("passengers", "passengers"), ("fuel_consumption", "total_gallons")):
        totals = inputs.raw(spark, data_dir, name).groupBy(F.col("unique_carrier").alias("carrier")).agg(F.sum(value).alias(value))
        out = out.join(totals, "carrier", "left")
    return out


def carrier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay, monthly distance, passengers and fuel per carrier, side by side."""
    return _carriers(spark, data_dir).drop("mean_distance")


def fuel_per_passenger_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel per passenger and kilometre of each carrier, and its correlation with the carriers' delay."""
    rows = _carriers(spark, data_dir).select(
        "carrier", "avg_monthly_delay", F.col("passengers").cast("double").alias("passengers"),
        F.col("total_gallons").cast("double").alias("total_gallons"), (F.col("mean_distance") * KM_PER_MILE).alias("mean_distance_km"),
    ).withColumn("gallons_per_passenger_km", F.try_divide("total_gallons", F.col("passengers") * F.col("mean_distance_km")))
    # The window holds one row per carrier.
    carriers = Window.partitionBy(F.lit(0))
    both = F.col("avg_monthly_delay").isNotNull() & F.col("gallons_per_passenger_km").isNotNull()
    delay, fuel = F.when(both, F.col("avg_monthly_delay")), F.when(both, F.col("gallons_per_passenger_km"))
    varies = (F.min(delay).over(carriers) < F.max(delay).over(carriers)) & (F.min(fuel).over(carriers) < F.max(fuel).over(carriers))
    spread = F.stddev_pop(delay).over(carriers) * F.stddev_pop(fuel).over(carriers)
    return rows.withColumn("delay_correlation", F.when(varies, F.try_divide(F.covar_pop(delay, fuel).over(carriers), spread)))


def delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay and taxi-out time by scheduled hour of departure, and by the route's mean delay in whole minutes."""
    cleaned = inputs.cleaned(spark, data_dir).select("id", "origin", "dest", "crs_dep_time", "arr_delay", "taxi_out")
    routes = encoders.RouteMeanEncoder(["origin", "dest"], 100).fit(prepare.train_rows(cleaned))
    hour = F.struct(F.lit("hour").alias("profile"), F.pmod(F.floor(F.col("crs_dep_time") / 100), F.lit(24)).cast("int").alias("bucket"))
    route = F.when(
        F.col("has_origin__dest_mean") == 1,
        F.struct(F.lit("route_mean").alias("profile"), F.floor("origin__dest_mean").cast("int").alias("bucket")),
    )
    both = routes.transform(cleaned).select(F.explode(F.array(hour, route)).alias("_p"), "arr_delay", "taxi_out").filter("_p is not null")
    return both.groupBy("_p.profile", "_p.bucket").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"),
        F.median("arr_delay").alias("median_arr_delay"), F.avg("taxi_out").alias("mean_taxi_out"),
    )


def event_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events by type and severity, 0 in empty cells (a pivot)."""
    ev = inputs.raw(spark, data_dir, "weather_events").dropDuplicates(["event_id"]).filter(F.col("severity").isNotNull())
    wide = ev.groupBy("event_type").pivot("severity").count().fillna(0)
    sev = [c for c in wide.columns if c != "event_type"]
    return wide.unpivot("event_type", sev, "severity", "events").select(
        "event_type", "severity", F.col("events").cast("long").alias("events")
    )


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Arrival delay in equal-width bins from min to max; empty bins included."""
    return reports.histogram(inputs.cleaned(spark, data_dir), "arr_delay", bins, spark.range(1, bins + 1))


def delay_box_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of departure delay by origin weather class and arrival delay by destination class."""
    both = weather.delays_by_class(inputs.cleaned(spark, data_dir), inputs.raw(spark, data_dir, "daily_weather")).filter(
        F.col("weather") != "Unknown"
    )
    return reports.box_summary(both, ["side", "weather"], "v").select(
        "side", "weather", "flights", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def taxi_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-out by actual departure hour and taxi-in by actual arrival hour: count, mean, median."""
    c = inputs.cleaned(spark, data_dir)
    dep = c.select(F.lit("departure").alias("side"), F.pmod(F.floor(F.col("dep_time") / 100), F.lit(24)).cast("int").alias("hour"), F.col("taxi_out").alias("taxi"))
    arr = c.select(F.lit("arrival").alias("side"), F.pmod(F.floor(F.col("arr_time") / 100), F.lit(24)).cast("int").alias("hour"), F.col("taxi_in").alias("taxi"))
    g = dep.unionByName(arr).groupBy("side", "hour").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("taxi").alias("mean_taxi"), F.median("taxi").alias("median_taxi")
    )
    return g


def busiest_airports(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top airports by departing plus arriving flights, ties by code."""
    counts = reports.endpoint_counts(inputs.curated(spark, data_dir))
    r = reports.ranked(counts, [F.desc("total_flights"), F.asc("airport")])
    return r.filter(F.col("rank") <= top).select("rank", "airport", "outbound_flights", "inbound_flights", "total_flights")


def busiest_airports_by_passengers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top airports by passengers with their flight totals and flight rank."""
    pax = reports.ranked(airport_passenger_totals(spark, data_dir), [F.desc("total_passengers"), F.asc("airport")])
    pax = pax.filter(F.col("rank") <= top)
    fl = reports.ranked(reports.endpoint_counts(inputs.curated(spark, data_dir)), [F.desc("total_flights"), F.asc("airport")], "flight_rank")
    j = pax.join(fl.select("airport", "total_flights", "flight_rank"), "airport", "left")
    return j.select(
        "rank", "airport", "total_passengers",
        F.coalesce("total_flights", F.lit(0)).cast("long").alias("total_flights"), "flight_rank",
    )


def top_airport_coverage(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Share of all flight endpoints (origins and destinations as one bag) at the top airports."""
    f = inputs.curated(spark, data_dir)
    ends = f.select(F.explode(F.array("origin", "dest")).alias("airport"))
    counts = ends.groupBy("airport").agg(F.count(F.lit(1)).alias("n"))
    topn = counts.orderBy(F.desc("n"), F.asc("airport")).limit(top)
    total = counts.agg(F.sum("n").alias("endpoints"))
    kept = topn.agg(F.sum("n").alias("top_endpoints"))
    return total.crossJoin(kept).select(
        F.col("endpoints").cast("long"),
        F.coalesce("top_endpoints", F.lit(0)).cast("long").alias("top_endpoints"),
        (F.col("top_endpoints") / F.col("endpoints")).alias("share"),
    )
