WITH o AS (SELECT origin a, count(*) n FROM curated GROUP BY 1), i AS (SELECT dest a, count(*) n FROM curated GROUP BY 1),
t AS (SELECT coalesce(o.a, i.a) airport, coalesce(o.n, 0) outbound_flights, coalesce(i.n, 0) inbound_flights FROM o FULL JOIN i ON o.a = i.a),
r AS (SELECT row_number() OVER (ORDER BY outbound_flights + inbound_flights DESC, airport)::INT AS rank, airport,
  outbound_flights::BIGINT outbound_flights, inbound_flights::BIGINT inbound_flights, (outbound_flights + inbound_flights)::BIGINT AS total_flights FROM t)
SELECT * FROM r WHERE rank <= 10
