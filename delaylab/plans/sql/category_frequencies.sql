WITH l AS (
  UNPIVOT (SELECT op_unique_carrier, mkt_carrier, origin, dest, origin_city_name, dest_city_name FROM curated)
  ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS flights FROM l WHERE value IS NOT NULL GROUP BY 1, 2
