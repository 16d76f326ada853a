"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``<job>.sql`` file is a query over views named like the input tables
(``flights``, ``weather_events``, ...). It may refer to the shared common
table expressions below: ``curated`` (typed, NaN-free, one row per id, with
scheduled timestamps), ``cleaned`` (curated rows with every operational
column present), ``events`` (distinct events in local wall time with
flags and severity rank) and ``train_rows`` / ``test_rows`` (the split of
``cleaned``). ``reference_sql(name)`` returns the full text.
"""

from __future__ import annotations

from pathlib import Path

_DOUBLES = [
    "crs_elapsed_time", "distance", "dep_time", "dep_delay", "taxi_out", "wheels_off",
    "wheels_on", "taxi_in", "arr_time", "arr_delay", "actual_elapsed_time", "air_time",
    "flights", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay", "first_dep_time", "total_add_gtime", "longest_add_gtime",
]
_OTHERS = [
    "mkt_unique_carrier", "branded_code_share", "mkt_carrier", "mkt_carrier_fl_num",
    "op_unique_carrier", "tail_num", "op_carrier_fl_num", "origin_airport_id", "origin",
    "origin_city_name", "dest_airport_id", "dest", "dest_city_name", "crs_dep_time",
    "crs_arr_time", "cancelled", "cancellation_code", "diverted", "dup", "no_name",
]
_OPERATIONAL = [
    "tail_num", "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on",
    "taxi_in", "arr_time", "arr_delay", "actual_elapsed_time", "air_time",
]


def _curated_cte() -> str:
    cols = ",\n      ".join(
        [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES] + _OTHERS
    )
    return f"""curated AS (
  SELECT *,
    fl_date::TIMESTAMP + to_minutes((crs_dep_time // 100) * 60 + (crs_dep_time % 100)) AS fl_date_crs_dep_time,
    fl_date::TIMESTAMP + to_minutes((crs_arr_time // 100) * 60 + (crs_arr_time % 100)) AS fl_date_crs_arr_time
  FROM (
    SELECT id, try_strptime(substr(fl_date, 1, 10), '%Y-%m-%d')::DATE AS fl_date,
      {cols}
    FROM flights
    QUALIFY row_number() OVER (PARTITION BY id) = 1
  ) WHERE fl_date IS NOT NULL
)"""


def _cleaned_cte() -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in _OPERATIONAL)
    return f"cleaned AS (SELECT * FROM curated WHERE {cond})"


_EVENTS_CTE = """events AS (
  SELECT event_id, iata_code,
    timezone(time_zone, timezone('UTC', start_time_utc)) AS start_time_local,
    timezone(time_zone, timezone('UTC', end_time_utc)) AS end_time_local,
    (lower(event_type) = 'cold')::INT AS cold, (lower(event_type) = 'fog')::INT AS fog,
    (lower(event_type) = 'hail')::INT AS hail,
    (lower(event_type) = 'precipitation')::INT AS precipitation,
    (lower(event_type) = 'rain')::INT AS rain, (lower(event_type) = 'snow')::INT AS snow,
    (lower(event_type) = 'storm')::INT AS storm,
    CASE severity WHEN 'Light' THEN 1 WHEN 'UNK' THEN 1 WHEN 'Moderate' THEN 2
      WHEN 'Heavy' THEN 3 WHEN 'Severe' THEN 3 WHEN 'Other' THEN 3 END AS severity
  FROM (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
)"""


_SPLIT = "('0x' || substr(md5('729:' || id::VARCHAR), 1, 8))::BIGINT % 100"
_SPLIT_CTES = f"""train_rows AS (SELECT * FROM cleaned WHERE {_SPLIT} >= 20),
test_rows AS (SELECT * FROM cleaned WHERE {_SPLIT} < 20)"""


def common_ctes() -> str:
    return ",\n".join([_curated_cte(), _cleaned_cte(), _EVENTS_CTE, _SPLIT_CTES])


def reference_sql(name: str) -> str:
    """Full DuckDB text of ``<name>.sql`` with the shared CTEs in front."""
    text = (Path(__file__).parent / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    if body[:4].upper() == "WITH":
        return "WITH " + common_ctes() + ",\n" + body[4:].lstrip()
    return "WITH " + common_ctes() + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
