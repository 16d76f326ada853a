WITH l AS (
  UNPIVOT (SELECT arr_delay y, crs_dep_time::DOUBLE crs_dep_time, crs_arr_time::DOUBLE crs_arr_time, crs_elapsed_time, distance, dep_time,
    dep_delay, taxi_out, wheels_off, wheels_on, taxi_in, arr_time, actual_elapsed_time, air_time FROM cleaned)
  ON COLUMNS(* EXCLUDE (y)) INTO NAME column_name VALUE x
), s AS (
  SELECT column_name, count(*) n, covar_pop(y, x) c, var_pop(x) vx, var_pop(y) vy FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1
)
SELECT column_name, n, CASE WHEN vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS r, CASE WHEN vx > 0 AND vy > 0 THEN c * c / (vx * vy) END AS r2 FROM s
