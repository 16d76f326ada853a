WITH s AS (
  SELECT CASE WHEN strpos(origin_city_name, ', ') > 0 THEN substr(origin_city_name, strpos(origin_city_name, ', ') + 2, 2) END AS state,
    mkt_carrier_fl_num FROM curated
), t AS (
  SELECT state, count(mkt_carrier_fl_num) AS flights, count(mkt_carrier_fl_num) / (SELECT count(*) FROM curated) AS share
  FROM s WHERE state IS NOT NULL GROUP BY state
), r AS (
  SELECT state, row_number() OVER (ORDER BY flights DESC, state)::INT AS rank, flights, share FROM t
), c AS (
  SELECT state, rank, flights, share, sum(share) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_share FROM r
)
SELECT state, rank, flights, cumulative_share FROM c WHERE cumulative_share - share < 0.5
