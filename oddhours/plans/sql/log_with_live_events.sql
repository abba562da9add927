SELECT * FROM access_logs WHERE date IS NOT NULL UNION ALL SELECT * FROM live_events
