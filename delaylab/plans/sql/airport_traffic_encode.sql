WITH o AS (SELECT origin k, count(*) n FROM train_rows GROUP BY 1), d AS (SELECT dest k, count(*) n FROM train_rows GROUP BY 1)
SELECT c.id, coalesce(o.n, 0)::BIGINT AS outbound_flights, coalesce(d.n, 0)::BIGINT AS inbound_flights
FROM cleaned c LEFT JOIN o ON o.k = c.origin LEFT JOIN d ON d.k = c.dest
