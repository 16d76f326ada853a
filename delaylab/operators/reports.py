"""Distributed aggregates behind the exploratory reports.

Every report reduces the rows with a ``groupBy``/``agg`` first; windows and
rankings only ever run over the aggregated rows (airports, states, bins),
never over raw flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaylab.operators.sizing import broadcast_if_small


def long_values(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value", cast: str = "double") -> DataFrame:
    """Unpivot ``cols`` into (name, value) rows; one per row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*")


def describe(df: DataFrame, cols: list[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, nulls ignored.

    A column without values has a count of 0 and nulls.

    Exact quartiles interpolate linearly at (count-1)p; ``approx`` uses
    ``percentile_approx`` whose values are observed values within 1/accuracy rank error.
    """
    long = long_values(df, cols)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = (
        F.percentile_approx("value", probs, accuracy)
        if approx
        else F.percentile(F.col("value"), probs)
    )
    g = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return g.select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


def profile_nulls(df: DataFrame, date_col: str = "fl_date") -> DataFrame:
    """Null count per column with the row count and the date range, in one aggregate."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    aggs += [F.count(F.lit(1)).alias("_rows"), F.min(date_col).alias("_min"), F.max(date_col).alias("_max")]
    one = df.agg(*aggs)
    stacked = one.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in df.columns])
        ).alias("_p"),
        "_rows", "_min", "_max",
    )
    return stacked.select(
        "_p.column_name", "_p.null_count",
        F.col("_rows").cast("long").alias("row_count"),
        F.col("_min").alias(f"min_{date_col}"),
        F.col("_max").alias(f"max_{date_col}"),
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per distinct non-null value of each column."""
    long = long_values(df, cols, cast="string").filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("flights"))


def group_summary(df: DataFrame, key: Column, value: str, key_name: str) -> DataFrame:
    """count, mean and sample std of ``value`` per key."""
    return df.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(value).alias(f"mean_{value}"),
        F.stddev_samp(value).alias(f"std_{value}"),
    )


def share(numer: Column, denom: Column) -> Column:
    return F.when(denom > 0, numer / denom)


def endpoint_counts(df: DataFrame) -> DataFrame:
    """Per airport: outbound (as origin), inbound (as dest) and total flights; a missing side is 0."""
    out = df.groupBy(F.col("origin").alias("airport")).agg(F.count(F.lit(1)).alias("outbound_flights"))
    inn = df.groupBy(F.col("dest").alias("airport")).agg(F.count(F.lit(1)).alias("inbound_flights"))
    j = out.join(inn, "airport", "full").filter(F.col("airport").isNotNull())
    return j.select(
        "airport",
        F.coalesce("outbound_flights", F.lit(0)).cast("long").alias("outbound_flights"),
        F.coalesce("inbound_flights", F.lit(0)).cast("long").alias("inbound_flights"),
    ).withColumn("total_flights", F.col("outbound_flights") + F.col("inbound_flights"))


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``row_number`` over an already aggregated table (airports, states)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def histogram(df: DataFrame, col: str, bins: int, spark_range: DataFrame) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; every bin is reported.

    The bin from arithmetic is corrected by comparing with its exact edges, so
    membership follows ``lower <= x < upper`` to the last bit.
    """
    lim = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    x = df.select(F.col(col).alias("x")).filter(F.col("x").isNotNull()).crossJoin(F.broadcast(lim))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1
    )
    b = F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))
    lower = F.col("lo") + (b - 1) * width
    upper = F.col("lo") + b * width
    fixed = (
        F.when((b > 1) & (F.col("x") < lower), b - 1)
        .when((b < bins) & (F.col("x") >= upper) & (F.col("hi") != F.col("lo")), b + 1)
        .otherwise(b)
    )
    counts = x.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("flights"))
    grid = spark_range.select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(lim))
    w = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).cast("double").alias("lower"),
        (F.col("lo") + F.col("bin") * w).cast("double").alias("upper"),
        F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
    )


def box_summary(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group.

    Quartiles come from one aggregate; the small per-group table is broadcast
    back to the rows for the whisker and outlier aggregate.
    """
    v = F.col(value)
    rows = df.filter(v.isNotNull())
    q = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        *group_cols, "flights",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    j = rows.join(broadcast_if_small(q), group_cols)
    w = j.groupBy(*group_cols).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).cast("long").alias("outliers"),
    )
    return q.join(w, group_cols)
