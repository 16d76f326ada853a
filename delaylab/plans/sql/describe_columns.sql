WITH l AS (
  UNPIVOT (SELECT crs_dep_time::DOUBLE crs_dep_time, crs_arr_time::DOUBLE crs_arr_time, crs_elapsed_time, distance, dep_time, dep_delay,
    taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, actual_elapsed_time, air_time FROM cleaned)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
