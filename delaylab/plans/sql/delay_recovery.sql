SELECT count(*) FILTER (WHERE dep_delay > 0) AS late_departures,
  (count(*) FILTER (WHERE dep_delay > 0 AND arr_delay <= dep_delay)) / nullif(count(*) FILTER (WHERE dep_delay > 0), 0) AS share_no_worse,
  (count(*) FILTER (WHERE dep_delay > 0 AND arr_delay <= 0)) / nullif(count(*) FILTER (WHERE dep_delay > 0), 0) AS share_on_time
FROM curated
