WITH md AS (SELECT op_unique_carrier c, month(fl_date) mo, avg(arr_delay) d FROM curated WHERE op_unique_carrier IS NOT NULL GROUP BY 1, 2),
d AS (SELECT c, avg(d) v FROM md GROUP BY 1),
k AS (SELECT op_unique_carrier c, avg(distance) * 1.609344 km FROM curated WHERE op_unique_carrier IS NOT NULL GROUP BY 1),
p AS (SELECT unique_carrier c, sum(passengers)::DOUBLE v FROM passengers GROUP BY 1),
g AS (SELECT unique_carrier c, sum(total_gallons)::DOUBLE v FROM fuel_consumption GROUP BY 1),
r AS (SELECT k.c AS carrier, d.v AS avg_monthly_delay, p.v AS passengers, g.v AS total_gallons, k.km AS mean_distance_km,
  g.v / nullif(p.v * k.km, 0) AS gallons_per_passenger_km
  FROM k LEFT JOIN d ON d.c = k.c LEFT JOIN p ON p.c = k.c LEFT JOIN g ON g.c = k.c)
SELECT *, (SELECT corr(avg_monthly_delay, gallons_per_passenger_km) FROM r) AS delay_correlation FROM r
