SELECT *, NULL::INT AS is_insider_threat
FROM time_features
WHERE user_id IS NOT NULL AND log_id NOT IN (SELECT log_id FROM access_logs)
