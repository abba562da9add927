SELECT * FROM access_logs
UNION ALL
SELECT * FROM added_events WHERE date <= (SELECT max(date) FROM threat_scores)
