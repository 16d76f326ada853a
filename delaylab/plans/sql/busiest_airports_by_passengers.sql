WITH o AS (SELECT origin a, sum(passengers) p FROM passengers GROUP BY 1), i AS (SELECT dest a, sum(passengers) p FROM passengers GROUP BY 1),
pt AS (SELECT coalesce(o.a, i.a) airport, coalesce(o.p, 0) + coalesce(i.p, 0) total_passengers FROM o FULL JOIN i ON o.a = i.a),
pr AS (SELECT row_number() OVER (ORDER BY total_passengers DESC, airport)::INT AS rank, airport, total_passengers FROM pt),
fo AS (SELECT origin a, count(*) n FROM curated GROUP BY 1), fi AS (SELECT dest a, count(*) n FROM curated GROUP BY 1),
ft AS (SELECT coalesce(fo.a, fi.a) airport, coalesce(fo.n, 0) + coalesce(fi.n, 0) total_flights FROM fo FULL JOIN fi ON fo.a = fi.a),
fr AS (SELECT airport, total_flights, row_number() OVER (ORDER BY total_flights DESC, airport)::INT AS flight_rank FROM ft)
SELECT pr.rank, pr.airport, pr.total_passengers, coalesce(fr.total_flights, 0)::BIGINT AS total_flights, fr.flight_rank
FROM pr LEFT JOIN fr ON fr.airport = pr.airport WHERE pr.rank <= 10
