WITH o AS (SELECT origin a, sum(passengers) p FROM passengers GROUP BY 1), i AS (SELECT dest a, sum(passengers) p FROM passengers GROUP BY 1)
SELECT coalesce(o.a, i.a) AS airport, coalesce(o.p, 0) AS outbound_passengers, coalesce(i.p, 0) AS inbound_passengers,
  coalesce(o.p, 0) + coalesce(i.p, 0) AS total_passengers
FROM o FULL JOIN i ON o.a = i.a
