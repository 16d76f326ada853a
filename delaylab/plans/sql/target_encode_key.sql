WITH g AS (
  SELECT origin AS k, avg(arr_delay) m, median(arr_delay) md, stddev_samp(arr_delay) s, min(arr_delay) mn, max(arr_delay) mx
  FROM train_rows WHERE origin IS NOT NULL AND arr_delay IS NOT NULL GROUP BY origin
), fb AS (
  SELECT (SELECT avg(arr_delay) FROM train_rows) m, (SELECT median(arr_delay) FROM train_rows) md,
    (SELECT max(s) FROM g) s, (SELECT min(mn) FROM g) mn, (SELECT max(mx) FROM g) mx
)
SELECT c.id, coalesce(g.m, fb.m) AS origin_delay_mean, coalesce(g.md, fb.md) AS origin_delay_median,
  coalesce(g.s, fb.s) AS origin_delay_std, coalesce(g.mn, fb.mn) AS origin_delay_min, coalesce(g.mx, fb.mx) AS origin_delay_max
FROM cleaned c LEFT JOIN g ON g.k = c.origin CROSS JOIN fb
