SELECT * FROM access_logs
