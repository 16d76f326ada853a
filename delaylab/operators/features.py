"""Feature steps that can be chained: each is fitted on training rows and applied to any rows.

A step has ``fit(train) -> fitted`` and the fitted step ``transform(df)``;
``FeaturePipeline`` chains them. Stateless steps fit to themselves.

A fitted step saves itself with ``save(spark, path)``. Weather tables are inputs of a
pipeline, not part of it: they are given anew when it is loaded.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylab.functions.columns import haul_code, hour_of, route_label
from delaylab.operators import encoders, transforms, weather
from delaylab.operators.persist import load_params, save_params


def numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """The columns of numeric type, in order, except those named in ``without``: keys and codes that only look like numbers."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in without]


@dataclass
class ScheduleParts:
    """``month``, ``day`` (of month), ``hour`` of departure and ``haul`` code."""

    def fit(self, train: DataFrame) -> "ScheduleParts":
        return self

    def save(self, spark: SparkSession, path: str) -> None:
        """Nothing to save."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScheduleParts":
        return cls()

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "month": F.month("fl_date"),
                "day": F.dayofmonth("fl_date"),
                "hour": hour_of("crs_dep_time"),
                "haul": haul_code("crs_elapsed_time"),
                "route_label": route_label("origin_city_name", "dest_city_name"),
            }
        )


@dataclass
class EventWeather:
    """The 16 event-weather columns from a localised events table (an input, not fitted). Rows that have them keep theirs."""

    events: DataFrame
    bucket_minutes: int = 360

    def fit(self, train: DataFrame) -> "EventWeather":
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        if set(weather.EVENT_COLUMNS) <= set(df.columns):
            return df
        return weather.add_event_weather(df, self.events, self.bucket_minutes)


@dataclass
class DailyWeather:
    """Conditions and weather class at both ends from the daily table (an input). Rows that have them keep theirs."""

    daily: DataFrame

    def fit(self, train: DataFrame) -> "DailyWeather":
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        if set(weather.DAILY_COLUMNS) <= set(df.columns):
            return df
        return weather.add_daily_weather(df, self.daily)


@dataclass
class Fitted:
    """Wrap an encoder so that it fits like a step."""

    encoder: object

    def fit(self, train: DataFrame):
        return self.encoder.fit(train)


_SAVED_STEPS = {
    "schedule parts": ScheduleParts,
    "group statistics": encoders.GroupStatsModel,
    "group means": encoders.RouteMeanModel,
    "traffic": encoders.TrafficModel,
    "time polynomials": transforms.TimePolynomialModel,
}
_WEATHER_STEPS = {"event weather": EventWeather, "daily weather": DailyWeather}


@dataclass
class FittedPipeline:
    steps: list

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the list of steps, and each fitted step in a folder of its own."""
        names = {kind: name for name, kind in (_SAVED_STEPS | _WEATHER_STEPS).items()}
        save_params(spark, {"steps": [names[type(s)] for s in self.steps]}, f"{path}/steps")
        for i, step in enumerate(self.steps):
            if type(step) in _SAVED_STEPS.values():
                step.save(spark, f"{path}/{i}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, *, events: DataFrame | None = None, daily: DataFrame | None = None) -> FittedPipeline:
        """The saved steps. ``events`` (localised) and ``daily`` are needed by pipelines that look up weather."""
        tables = {"event weather": events, "daily weather": daily}
        steps = []
        for i, name in enumerate(load_params(spark, f"{path}/steps")["steps"]):
            if name in _SAVED_STEPS:
                steps.append(_SAVED_STEPS[name].load(spark, f"{path}/{i}"))
            elif tables[name] is None:
                raise ValueError(f"this pipeline needs a table of {name}")
            else:
                steps.append(_WEATHER_STEPS[name](tables[name]))
        return cls(steps)

    def transform(self, df: DataFrame) -> DataFrame:
        for s in self.steps:
            df = s.transform(df)
        return df

    def transform_training(self, df: DataFrame) -> DataFrame:
        """The features of the rows that the steps were fitted on, without a row's own label where a step can leave it out."""
        for s in self.steps:
            df = getattr(s, "transform_training", s.transform)(df)
        return df


@dataclass
class FeaturePipeline:
    """Steps fitted in order; each later step is fitted on the output of the earlier ones."""

    steps: list = field(default_factory=list)

    def fit_transform(self, train: DataFrame) -> tuple[FittedPipeline, DataFrame]:
        """Fit the steps and return the transformed training rows, persisted.

        The caller owns the returned frame and should unpersist it when done.
        """
        fitted, held = [], []
        cur = train
        for s in self.steps:
            f = s.fit(cur)
            fitted.append(f)
            cur = f.transform(cur).persist()
            held.append(cur)
        if len(held) > 1:
            cur.count()  # computed from the earlier steps' rows while those are still held
        for h in held[:-1]:
            h.unpersist()
        return FittedPipeline(fitted), cur

    def fit(self, train: DataFrame) -> FittedPipeline:
        """Fit the steps in order.

        Between steps the transformed training rows are persisted, so a later
        step's fit does not recompute the joins of the earlier ones; they are
        released once fitting ends.
        """
        fitted, held = [], []
        cur = train
        for i, s in enumerate(self.steps):
            f = s.fit(cur)
            fitted.append(f)
            if i < len(self.steps) - 1:
                cur = f.transform(cur).persist()
                held.append(cur)
        for h in held:
            h.unpersist()
        return FittedPipeline(fitted)


@dataclass
class TimePolynomials:
    degree: int = 6
    decode_first: bool = True

    def fit(self, train: DataFrame) -> transforms.TimePolynomialModel:
        return transforms.fit_time_polynomials(train, self.degree, self.decode_first)


def route_means(max_groups: int | None = 100) -> Fitted:
    return Fitted(encoders.RouteMeanEncoder(["origin", "dest"], max_groups))


def traffic() -> Fitted:
    return Fitted(encoders.TrafficEncoder())


def group_stats(keys: list[str], fold: Column | None = None) -> Fitted:
    return Fitted(encoders.GroupStatsEncoder(keys, fold=fold))
