SELECT 'departure' AS side, (floor(dep_time / 100)::BIGINT % 24)::INT AS hour, count(*) AS flights, avg(taxi_out) AS mean_taxi, median(taxi_out) AS median_taxi
FROM cleaned GROUP BY 1, 2
UNION ALL
SELECT 'arrival', (floor(arr_time / 100)::BIGINT % 24)::INT, count(*), avg(taxi_in), median(taxi_in) FROM cleaned GROUP BY 1, 2
