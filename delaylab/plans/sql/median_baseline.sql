WITH tr AS (SELECT * FROM train_rows WHERE arr_delay > 0), te AS (SELECT * FROM test_rows WHERE arr_delay > 0),
m AS (SELECT median(arr_delay) m FROM tr)
SELECT m.m AS train_median, count(*) AS n_test, median(abs(arr_delay - m.m)) AS median_abs_error,
  1 - sum((arr_delay - m.m) ^ 2) / (var_pop(arr_delay) * count(*)) AS r2
FROM te CROSS JOIN m GROUP BY m.m
