SELECT count(*) FILTER (WHERE arr_delay > 0) AS late_arrivals,
  (count(*) FILTER (WHERE arr_delay > 0 AND dep_delay > 0)) / nullif(count(*) FILTER (WHERE arr_delay > 0), 0) AS share_departed_late,
  (count(*) FILTER (WHERE arr_delay > 0 AND dep_delay >= arr_delay)) / nullif(count(*) FILTER (WHERE arr_delay > 0), 0) AS share_departure_covers
FROM curated
