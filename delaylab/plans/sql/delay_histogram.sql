WITH lim AS (SELECT min(arr_delay) lo, max(arr_delay) hi FROM cleaned),
b AS (SELECT range::INT AS bin FROM range(1, 101)),
e AS (SELECT bin, lo + (bin - 1) * (hi - lo) / 100 AS lower, lo + bin * (hi - lo) / 100 AS upper, lo, hi FROM b CROSS JOIN lim)
SELECT bin, lower, upper,
  (SELECT count(*) FROM cleaned c WHERE CASE WHEN e.hi = e.lo THEN e.bin = 1
     WHEN e.bin = 100 THEN c.arr_delay >= e.lower AND c.arr_delay <= e.hi
     ELSE c.arr_delay >= e.lower AND c.arr_delay < e.upper END) AS flights
FROM e
