WITH e AS (SELECT * FROM weather_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
v AS (SELECT * FROM e WHERE severity IS NOT NULL),
t AS (SELECT DISTINCT event_type FROM v), s AS (SELECT DISTINCT severity FROM v)
SELECT t.event_type, s.severity, (SELECT count(*) FROM v WHERE v.event_type = t.event_type AND v.severity = s.severity) AS events
FROM t CROSS JOIN s
