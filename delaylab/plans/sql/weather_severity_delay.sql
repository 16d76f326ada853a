WITH o AS (
  SELECT f.id, max(e.severity) severity
  FROM cleaned f JOIN events e ON e.iata_code = f.origin
    AND f.fl_date_crs_dep_time BETWEEN e.start_time_local AND e.end_time_local
  GROUP BY f.id
)
SELECT coalesce(o.severity, 0)::INT AS severity_o, count(*) AS flights,
  avg(c.arr_delay) AS mean_arr_delay, median(c.arr_delay) AS median_arr_delay
FROM cleaned c LEFT JOIN o ON o.id = c.id
GROUP BY 1
