WITH m AS (SELECT op_unique_carrier, month(fl_date) mo, avg(arr_delay) d FROM curated WHERE arr_delay IS NOT NULL GROUP BY 1, 2)
SELECT op_unique_carrier, count(*)::INT AS months, avg(d) AS avg_monthly_delay FROM m GROUP BY 1
