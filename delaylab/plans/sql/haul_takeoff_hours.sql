WITH g AS (
  SELECT CASE WHEN crs_elapsed_time / 60 < 3 THEN 'short' WHEN crs_elapsed_time / 60 < 6 THEN 'medium' ELSE 'long' END AS haul_band,
    round_even(wheels_off / 100, 0)::INT AS takeoff_hour, count(*) AS flights
  FROM curated WHERE crs_elapsed_time IS NOT NULL AND wheels_off IS NOT NULL GROUP BY 1, 2
)
SELECT haul_band, takeoff_hour, flights FROM g
WHERE flights = (SELECT max(flights) FROM g g2 WHERE g2.haul_band = g.haul_band)
