SELECT place, date, fetched_at,
  CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract_string(body, '$.days[0].conditions') END AS conditions
FROM weather_responses
