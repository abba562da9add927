SELECT *, CASE
    WHEN user_id IS NULL OR timestamp IS NULL THEN 'incomplete'
    WHEN timestamp > received_at THEN 'future'
    WHEN received_at >= date + INTERVAL 25 HOUR THEN 'late'
    ELSE 'timely'
END AS status
FROM time_features JOIN (SELECT DISTINCT log_id, received_at FROM siem_feed) USING (log_id)
