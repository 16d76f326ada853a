WITH s AS (
  SELECT CASE WHEN strpos(origin_city_name, ', ') > 0 THEN substr(origin_city_name, strpos(origin_city_name, ', ') + 2, 2) END AS state,
    mkt_carrier_fl_num FROM curated
)
SELECT state, count(mkt_carrier_fl_num) AS flights, count(mkt_carrier_fl_num) / (SELECT count(*) FROM curated) AS share
FROM s WHERE state IS NOT NULL GROUP BY state
