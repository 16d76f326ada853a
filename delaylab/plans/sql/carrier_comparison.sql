WITH md AS (SELECT op_unique_carrier c, month(fl_date) mo, avg(arr_delay) d FROM curated WHERE arr_delay IS NOT NULL GROUP BY 1, 2),
d AS (SELECT c, avg(d) v FROM md GROUP BY 1),
mm AS (SELECT op_unique_carrier c, month(fl_date) mo, sum(distance) s FROM curated GROUP BY 1, 2),
m AS (SELECT c, avg(s) v FROM mm GROUP BY 1),
p AS (SELECT unique_carrier c, sum(passengers) v FROM passengers GROUP BY 1),
g AS (SELECT unique_carrier c, sum(total_gallons) v FROM fuel_consumption GROUP BY 1),
k AS (SELECT DISTINCT op_unique_carrier c FROM curated WHERE op_unique_carrier IS NOT NULL)
SELECT k.c AS carrier, d.v AS avg_monthly_delay, m.v AS avg_monthly_distance, p.v AS passengers, g.v AS total_gallons
FROM k LEFT JOIN d ON d.c = k.c LEFT JOIN m ON m.c = k.c LEFT JOIN p ON p.c = k.c LEFT JOIN g ON g.c = k.c
