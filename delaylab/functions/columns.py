"""Scalar column expressions over flight and weather fields.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of",
    "nan_to_null",
    "date_prefix",
    "clock_minutes",
    "clock_timestamp",
    "decimal_hours",
    "hour_of",
    "bin_by_edges",
    "haul_code",
    "haul_class",
    "haul_band",
    "takeoff_hour",
    "localize_utc",
    "severity_rank",
    "EVENT_TYPES",
    "event_flag",
    "weather_class",
    "deslash",
    "state_of",
    "route_label",
    "flight_speed",
    "clip_at_zero",
    "icao_code",
    "first_day_conditions",
    "md5_bucket",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark treats NaN as larger than any number."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def date_prefix(text: Column | str) -> Column:
    """The date in the first 10 characters of ``YYYY-MM-DD...`` text; NULL if it does not parse."""
    return F.try_to_date(F.substring(col_of(text), 1, 10), "yyyy-MM-dd")


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of an unpadded ``hhmm`` integer: 5 is 5, 530 is 330, 2400 is 1440."""
    t = col_of(hhmm)
    return F.floor(t / 100) * 60 + F.pmod(t, F.lit(100))


def clock_timestamp(date: Column | str, hhmm: Column | str) -> Column:
    """Date at midnight plus the clock time; 2400 is midnight of the next day."""
    return F.timestamp_add(
        "MINUTE", clock_minutes(hhmm), col_of(date).cast("timestamp_ntz")
    )


def decimal_hours(hhmm: Column | str) -> Column:
    """``floor(t/100) + (t mod 100)/60`` with a non-negative remainder."""
    t = col_of(hhmm)
    return (F.floor(t / 100) + F.pmod(t, F.lit(100)) / 60.0).cast("double")


def hour_of(hhmm: Column | str) -> Column:
    return F.floor(col_of(hhmm) / 100).cast("int")


def bin_by_edges(
    x: Column | str,
    edges: Sequence[float],
    labels: Sequence,
    closed: str = "right",
) -> Column:
    """Bin ``x`` by consecutive edges. ``closed='right'`` gives (a, b]; ``'left'`` gives [a, b).

    Values outside the outer edges, and NULL, give NULL. Use +-inf edges for open ends.
    """
    x = col_of(x)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi) if closed == "right" else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def _hours(elapsed_minutes: Column | str) -> Column:
    return col_of(elapsed_minutes) / 60.0


def haul_code(elapsed_minutes: Column | str) -> Column:
    """Haul 1, 2, 3 for scheduled hours in (-99, 3], (3, 6], (6, 99]."""
    return bin_by_edges(_hours(elapsed_minutes), [-99, 3, 6, 99], [1, 2, 3], "right").cast("int")


def haul_class(elapsed_minutes: Column | str) -> Column:
    """Short, Medium, Long for scheduled hours in (0, 3], (3, 6], (6, 12]."""
    return bin_by_edges(
        _hours(elapsed_minutes), [0, 3, 6, 12], ["Short", "Medium", "Long"], "right"
    )


def haul_band(elapsed_minutes: Column | str) -> Column:
    """short, medium, long for scheduled hours below 3, in [3, 6), from 6 up."""
    inf = float("inf")
    return bin_by_edges(
        _hours(elapsed_minutes), [-inf, 3, 6, inf], ["short", "medium", "long"], "left"
    )


def takeoff_hour(wheels_off: Column | str) -> Column:
    """``wheels_off / 100`` rounded half to even: 1250 is 12, 1350 is 14, 2359 is 24."""
    return F.bround(col_of(wheels_off) / 100.0, 0).cast("int")


def localize_utc(ts_utc: Column | str, zone: Column | str) -> Column:
    """UTC wall time to local wall time in a per-row zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), col_of(zone), col_of(ts_utc))


# Weather-event severity ranks.
SEVERITY_RANKS = {"Light": 1, "UNK": 1, "Moderate": 2, "Heavy": 3, "Severe": 3, "Other": 3}


def severity_rank(severity: Column | str) -> Column:
    """Light, UNK: 1. Moderate: 2. Heavy, Severe, Other: 3. Anything else NULL; exact match."""
    s = col_of(severity)
    expr = None
    for name, rank in SEVERITY_RANKS.items():
        expr = F.when(s == name, F.lit(rank)) if expr is None else expr.when(s == name, F.lit(rank))
    return expr.cast("int")


# Weather-event types, lower-cased, one flag column each.
EVENT_TYPES = ["cold", "fog", "hail", "precipitation", "rain", "snow", "storm"]


def event_flag(event_type: Column | str, name: str) -> Column:
    """1 when the lower-cased event type equals ``name``, else 0."""
    return F.coalesce((F.lower(col_of(event_type)) == name).cast("int"), F.lit(0))


# Daily conditions text to weather class; anything else is unknown.
WEATHER_CLASSES = {
    "Clear": "Sunny",
    "Partially cloudy": "Cloudy",
    "Overcast": "Cloudy",
    "Rain": "Rainy",
    "Rain, Partially cloudy": "Rainy",
    "Rain, Overcast": "Rainy",
    "Snow": "Snowy",
    "Snow, Partially cloudy": "Snowy",
    "Snow, Overcast": "Snowy",
}
WEATHER_CLASS_ORDER = ["Sunny", "Cloudy", "Rainy", "Snowy"]


def weather_class(conditions: Column | str, unknown: str | None = "Unknown") -> Column:
    """Exact-match conditions text to Sunny, Cloudy, Rainy or Snowy, else ``unknown``."""
    pairs = []
    for k, v in WEATHER_CLASSES.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col_of(conditions))
    return F.coalesce(looked_up, F.lit(unknown)) if unknown is not None else looked_up


def deslash(place: Column | str) -> Column:
    """``'A/B/C, ST'`` to ``'A, ST'``: text before the first '/', then from the last ', ' on."""
    p = col_of(place)
    head = F.substring_index(p, "/", 1)
    tail = F.substring_index(p, ", ", -1)
    has_comma = F.instr(p, ", ") > 0
    stripped = F.when(has_comma, F.concat(head, F.lit(", "), tail)).otherwise(head)
    return F.when(F.instr(p, "/") > 0, stripped).otherwise(p)


def state_of(city: Column | str) -> Column:
    """The two characters after the first ', '; NULL when there is none."""
    c = col_of(city)
    pos = F.instr(c, ", ")
    return F.when(pos > 0, F.substring(c, pos + 2, 2))


def route_label(origin_city: Column | str, dest_city: Column | str) -> Column:
    """``origin + ' to ' + dest``; NULL when either is NULL."""
    return F.concat(col_of(origin_city), F.lit(" to "), col_of(dest_city))


def flight_speed(distance: Column | str, air_time: Column | str) -> Column:
    """Miles per minute; NULL when air time is NULL or 0."""
    return F.try_divide(col_of(distance), F.nullif(col_of(air_time), F.lit(0.0)))


def clip_at_zero(y: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    y = col_of(y)
    return F.when(y < 0, F.lit(0.0)).otherwise(y)


def icao_code(iata: Column | str) -> Column:
    return F.concat(F.lit("K"), col_of(iata))


def first_day_conditions(body: Column | str) -> Column:
    """``days[0].conditions`` of a JSON response; NULL when missing, empty or unparsable."""
    parsed = F.try_parse_json(col_of(body))
    return F.try_variant_get(parsed, "$.days[0].conditions", "string")


def md5_bucket(salt: str, key: Column | str, modulus: int) -> Column:
    """First 8 hex digits of ``md5(salt + key)`` as an unsigned integer, modulo ``modulus``.

    Depends on the key alone, so membership never changes with partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(salt), col_of(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(modulus)).cast("int")
