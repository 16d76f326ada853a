WITH p AS (
  SELECT id, origin_city_name AS o, dest_city_name AS d FROM curated
)
SELECT id,
  CASE WHEN strpos(o, '/') > 0 THEN split_part(o, '/', 1) ||
    CASE WHEN strpos(o, ', ') > 0 THEN ', ' || reverse(split_part(reverse(o), ' ,', 1)) ELSE '' END ELSE o END AS origin_place,
  CASE WHEN strpos(d, '/') > 0 THEN split_part(d, '/', 1) ||
    CASE WHEN strpos(d, ', ') > 0 THEN ', ' || reverse(split_part(reverse(d), ' ,', 1)) ELSE '' END ELSE d END AS dest_place,
  CASE WHEN strpos(o, ', ') > 0 THEN substr(o, strpos(o, ', ') + 2, 2) END AS origin_state,
  CASE WHEN strpos(d, ', ') > 0 THEN substr(d, strpos(d, ', ') + 2, 2) END AS dest_state,
  o || ' to ' || d AS route_label
FROM p
