SELECT
    e.log_id, e.user_id, e.timestamp, e.resource_accessed,
    count(*) AS staged_downloads, min(d.timestamp) AS first_staged_at, max(d.timestamp) AS last_staged_at
FROM access_logs e
JOIN access_logs d
    ON d.user_id = e.user_id AND d.timestamp < e.timestamp AND d.timestamp >= e.timestamp - INTERVAL 24 HOUR
WHERE e.action_type = 'EXPORT' AND d.action_type = 'DOWNLOAD' AND d.is_off_hours = 1
    AND d.resource_accessed IN (SELECT resource_accessed FROM resource_catalog WHERE is_sensitive)
GROUP BY ALL
