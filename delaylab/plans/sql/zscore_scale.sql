WITH s AS (SELECT avg(crs_elapsed_time) me, stddev_pop(crs_elapsed_time) se, avg(distance) md, stddev_pop(distance) sd FROM train_rows)
SELECT id,
  CASE WHEN se = 0 THEN CASE WHEN crs_elapsed_time IS NOT NULL THEN 0.0 END ELSE (crs_elapsed_time - me) / se END AS crs_elapsed_time_z,
  CASE WHEN sd = 0 THEN CASE WHEN distance IS NOT NULL THEN 0.0 END ELSE (distance - md) / sd END AS distance_z
FROM cleaned CROSS JOIN s
