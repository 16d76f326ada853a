WITH t AS (
  SELECT 'op_unique_carrier' c, op_unique_carrier v FROM train_rows UNION
  SELECT 'origin_city_name', origin_city_name FROM train_rows UNION
  SELECT 'dest_city_name', dest_city_name FROM train_rows UNION
  SELECT 'origin_airport_id', origin_airport_id::VARCHAR FROM train_rows UNION
  SELECT 'dest_airport_id', dest_airport_id::VARCHAR FROM train_rows
), s AS (
  SELECT 'op_unique_carrier' c, op_unique_carrier v FROM flights_to_score UNION
  SELECT 'origin_city_name', origin_city_name FROM flights_to_score UNION
  SELECT 'dest_city_name', dest_city_name FROM flights_to_score UNION
  SELECT 'origin_airport_id', origin_airport_id::VARCHAR FROM flights_to_score UNION
  SELECT 'dest_airport_id', dest_airport_id::VARCHAR FROM flights_to_score
)
SELECT c AS column_name, v AS value FROM t WHERE v IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.c = t.c AND s.v = t.v)
