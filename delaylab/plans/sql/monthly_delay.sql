SELECT month(fl_date)::INT AS month, count(*) AS flights, avg(arr_delay) AS mean_arr_delay, stddev_samp(arr_delay) AS std_arr_delay
FROM cleaned GROUP BY 1
