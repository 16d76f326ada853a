WITH m AS (SELECT op_unique_carrier, month(fl_date) mo, sum(distance) d FROM curated GROUP BY 1, 2)
SELECT op_unique_carrier, count(*)::INT AS months, avg(d) AS avg_monthly_distance FROM m GROUP BY 1
