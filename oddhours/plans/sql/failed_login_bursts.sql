WITH failures AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS previous
    FROM access_logs
    WHERE timestamp IS NOT NULL AND action_type = 'FAILED_LOGIN'
), runs AS (
    SELECT f.user_id, start.timestamp AS start_time, max(f.timestamp) AS end_time, count(*) AS failures,
           count(DISTINCT f.location) AS locations
    FROM failures f
    ASOF JOIN (SELECT * FROM failures WHERE previous IS NULL OR timestamp > previous + INTERVAL 10 MINUTE) start
        ON f.user_id = start.user_id AND f.timestamp >= start.timestamp
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM access_logs e
    WHERE e.user_id = runs.user_id AND e.action_type = 'LOGIN'
        AND e.timestamp > end_time AND e.timestamp <= end_time + INTERVAL 10 MINUTE
) AS followed_by_login
FROM runs
WHERE runs.failures >= 3
