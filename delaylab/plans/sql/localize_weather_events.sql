SELECT event_id, iata_code, start_time_local, end_time_local, cold, fog, hail, precipitation, rain, snow, storm, severity
FROM events
