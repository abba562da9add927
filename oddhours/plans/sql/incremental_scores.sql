SELECT * FROM threat_scores WHERE date > (SELECT max(date) FROM access_logs) - 3
