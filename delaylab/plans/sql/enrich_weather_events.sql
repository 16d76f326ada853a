-- Plain double join: origin events and destination events, each by airport and inclusive time range.
WITH o AS (
  SELECT f.id, max(e.cold) cold, max(e.fog) fog, max(e.hail) hail, max(e.precipitation) precipitation,
    max(e.rain) rain, max(e.snow) snow, max(e.storm) storm, max(e.severity) severity
  FROM curated f JOIN events e ON e.iata_code = f.origin
    AND f.fl_date_crs_dep_time BETWEEN e.start_time_local AND e.end_time_local
  GROUP BY f.id
), d AS (
  SELECT f.id, max(e.cold) cold, max(e.fog) fog, max(e.hail) hail, max(e.precipitation) precipitation,
    max(e.rain) rain, max(e.snow) snow, max(e.storm) storm, max(e.severity) severity
  FROM curated f JOIN events e ON e.iata_code = f.dest
    AND f.fl_date_crs_arr_time BETWEEN e.start_time_local AND e.end_time_local
  GROUP BY f.id
)
SELECT c.id,
  coalesce(o.cold, 0)::INT cold_o, coalesce(o.fog, 0)::INT fog_o, coalesce(o.hail, 0)::INT hail_o,
  coalesce(o.precipitation, 0)::INT precipitation_o, coalesce(o.rain, 0)::INT rain_o,
  coalesce(o.snow, 0)::INT snow_o, coalesce(o.storm, 0)::INT storm_o, coalesce(o.severity, 0)::INT severity_o,
  coalesce(d.cold, 0)::INT cold_d, coalesce(d.fog, 0)::INT fog_d, coalesce(d.hail, 0)::INT hail_d,
  coalesce(d.precipitation, 0)::INT precipitation_d, coalesce(d.rain, 0)::INT rain_d,
  coalesce(d.snow, 0)::INT snow_d, coalesce(d.storm, 0)::INT storm_d, coalesce(d.severity, 0)::INT severity_d
FROM curated c LEFT JOIN o ON o.id = c.id LEFT JOIN d ON d.id = c.id
