SELECT *, timestamp + to_minutes(session_duration_min) AS end_time
FROM access_logs
WHERE timestamp IS NOT NULL AND session_duration_min BETWEEN 1 AND 1440
