WITH e AS (SELECT origin a FROM curated UNION ALL SELECT dest FROM curated),
c AS (SELECT a, count(*) n FROM e GROUP BY 1),
t AS (SELECT n FROM c ORDER BY n DESC, a LIMIT 100)
SELECT (SELECT sum(n) FROM c)::BIGINT AS endpoints, (SELECT sum(n) FROM t)::BIGINT AS top_endpoints,
  (SELECT sum(n) FROM t) / (SELECT sum(n) FROM c) AS share
