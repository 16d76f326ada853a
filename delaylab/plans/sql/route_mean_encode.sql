WITH r AS (
  SELECT origin, dest, count(arr_delay) n, avg(arr_delay) m FROM train_rows GROUP BY origin, dest HAVING count(arr_delay) > 0
  ORDER BY n DESC, origin, dest LIMIT 100
)
SELECT c.id, coalesce(r.m, (SELECT avg(arr_delay) FROM train_rows)) AS origin__dest_mean,
  CASE WHEN r.m IS NULL THEN 0 ELSE 1 END::INT AS has_origin__dest_mean
FROM cleaned c LEFT JOIN r ON r.origin = c.origin AND r.dest = c.dest
