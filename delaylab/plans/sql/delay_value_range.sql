SELECT count(*) AS n, avg(arr_delay) AS mean, stddev_samp(arr_delay) AS std,
  avg(arr_delay) - 0.9944578832 * stddev_samp(arr_delay) AS lower, avg(arr_delay) + 0.9944578832 * stddev_samp(arr_delay) AS upper
FROM curated WHERE arr_delay IS NOT NULL
