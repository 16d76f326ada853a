WITH d AS (SELECT DISTINCT city, date, conditions FROM daily_weather),
j AS (
  SELECT f.id, o.conditions AS co, de.conditions AS cd, o.city IS NOT NULL AND de.city IS NOT NULL AS both_hit
  FROM curated f
  LEFT JOIN d o ON o.city = f.origin_city_name AND o.date = f.fl_date
  LEFT JOIN d de ON de.city = f.dest_city_name AND de.date = f.fl_date
)
SELECT id,
  CASE WHEN both_hit THEN co ELSE 'Unknown' END AS conditions_origin,
  CASE WHEN both_hit THEN cd ELSE 'Unknown' END AS conditions_dest,
  CASE WHEN NOT both_hit THEN 'Unknown'
    WHEN co = 'Clear' THEN 'Sunny' WHEN co IN ('Partially cloudy', 'Overcast') THEN 'Cloudy'
    WHEN co IN ('Rain', 'Rain, Partially cloudy', 'Rain, Overcast') THEN 'Rainy'
    WHEN co IN ('Snow', 'Snow, Partially cloudy', 'Snow, Overcast') THEN 'Snowy' ELSE 'Unknown' END AS weather_origin,
  CASE WHEN NOT both_hit THEN 'Unknown'
    WHEN cd = 'Clear' THEN 'Sunny' WHEN cd IN ('Partially cloudy', 'Overcast') THEN 'Cloudy'
    WHEN cd IN ('Rain', 'Rain, Partially cloudy', 'Rain, Overcast') THEN 'Rainy'
    WHEN cd IN ('Snow', 'Snow, Partially cloudy', 'Snow, Overcast') THEN 'Snowy' ELSE 'Unknown' END AS weather_dest
FROM j
