SELECT id, arr_delay FROM cleaned
WHERE arr_delay < 3 * (SELECT stddev_samp(arr_delay) FROM cleaned)
