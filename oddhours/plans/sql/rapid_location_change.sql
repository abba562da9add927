SELECT
    log_id, user_id, timestamp, location,
    lag(log_id) OVER in_time AS previous_log_id,
    lag(timestamp) OVER in_time AS previous_timestamp,
    lag(location) OVER in_time AS previous_location
FROM access_logs
WHERE timestamp IS NOT NULL AND location IS NOT NULL
WINDOW in_time AS (PARTITION BY user_id ORDER BY timestamp, log_id)
QUALIFY location <> previous_location AND timestamp <= previous_timestamp + INTERVAL 60 MINUTE
