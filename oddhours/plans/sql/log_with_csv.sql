SELECT * FROM access_logs UNION ALL SELECT * FROM csv_ingest WHERE log_id NOT IN (SELECT log_id FROM access_logs)
