SELECT day_of_week, hour_of_day, count(*) AS events
FROM access_logs
WHERE is_insider_threat = 1
GROUP BY ALL
