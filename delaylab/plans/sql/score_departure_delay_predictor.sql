WITH t AS (SELECT arr_delay y, dep_delay p FROM test_rows WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL)
SELECT count(*) AS n,
  1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) AS r2_raw,
  1 - sum((greatest(y, 0) - greatest(p, 0)) ^ 2) / (var_pop(greatest(y, 0)) * count(*)) AS r2_clipped,
  1 - sum((y - p) ^ 2) FILTER (WHERE y > 0) / (var_pop(y) FILTER (WHERE y > 0) * count(*) FILTER (WHERE y > 0)) AS r2_late_only
FROM t
