WITH g AS (
  SELECT op_unique_carrier k, avg(arr_delay) m, median(arr_delay) md, stddev_samp(arr_delay) s, min(arr_delay) mn, max(arr_delay) mx
  FROM cleaned WHERE op_unique_carrier IS NOT NULL GROUP BY 1
)
SELECT c.id, g.m AS op_unique_carrier_delay_mean, g.md AS op_unique_carrier_delay_median, g.s AS op_unique_carrier_delay_std,
  g.mn AS op_unique_carrier_delay_min, g.mx AS op_unique_carrier_delay_max
FROM cleaned c LEFT JOIN g ON g.k = c.op_unique_carrier
