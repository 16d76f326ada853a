SELECT id,
  floor(crs_dep_time / 100) + (crs_dep_time % 100) / 60.0 AS crs_dep_time_hours,
  floor(crs_arr_time / 100) + (crs_arr_time % 100) / 60.0 AS crs_arr_time_hours,
  month(fl_date)::INT AS month, day(fl_date)::INT AS day, (crs_dep_time // 100)::INT AS hour,
  CASE WHEN crs_elapsed_time / 60 > -99 AND crs_elapsed_time / 60 <= 3 THEN 1
       WHEN crs_elapsed_time / 60 > 3 AND crs_elapsed_time / 60 <= 6 THEN 2
       WHEN crs_elapsed_time / 60 > 6 AND crs_elapsed_time / 60 <= 99 THEN 3 END AS haul,
  CASE WHEN crs_elapsed_time / 60 > 0 AND crs_elapsed_time / 60 <= 3 THEN 'Short'
       WHEN crs_elapsed_time / 60 > 3 AND crs_elapsed_time / 60 <= 6 THEN 'Medium'
       WHEN crs_elapsed_time / 60 > 6 AND crs_elapsed_time / 60 <= 12 THEN 'Long' END AS haul_class,
  CASE WHEN crs_elapsed_time / 60 < 3 THEN 'short' WHEN crs_elapsed_time / 60 < 6 THEN 'medium'
       WHEN crs_elapsed_time / 60 >= 6 THEN 'long' END AS haul_band,
  round_even(wheels_off / 100, 0)::INT AS takeoff_hour
FROM curated
