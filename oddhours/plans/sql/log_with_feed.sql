SELECT * FROM access_logs UNION ALL SELECT * FROM added_events
