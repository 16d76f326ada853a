WITH moves AS (
  SELECT origin AS airport, fl_date_crs_dep_time AS at, 'departure' AS kind FROM curated
  UNION ALL
  SELECT dest, fl_date_crs_arr_time, 'arrival' FROM curated
),
at_origin AS (
  SELECT f.id,
    count(*) FILTER (m.kind = 'departure') AS departures,
    count(*) FILTER (m.kind = 'arrival') AS arrivals
  FROM curated f JOIN moves m ON m.airport = f.origin
    AND m.at BETWEEN f.fl_date_crs_dep_time - INTERVAL 30 MINUTE AND f.fl_date_crs_dep_time + INTERVAL 30 MINUTE
  GROUP BY f.id
),
at_dest AS (
  SELECT f.id,
    count(*) FILTER (m.kind = 'departure') AS departures,
    count(*) FILTER (m.kind = 'arrival') AS arrivals
  FROM curated f JOIN moves m ON m.airport = f.dest
    AND m.at BETWEEN f.fl_date_crs_arr_time - INTERVAL 30 MINUTE AND f.fl_date_crs_arr_time + INTERVAL 30 MINUTE
  GROUP BY f.id
)
SELECT f.id, o.departures AS origin_departures, o.arrivals AS origin_arrivals,
  d.departures AS dest_departures, d.arrivals AS dest_arrivals
FROM curated f JOIN at_origin o ON o.id = f.id JOIN at_dest d ON d.id = f.id
