WITH starts AS (
    SELECT DISTINCT user_id, timestamp AS start_time
    FROM sessions own
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT *, timestamp::DATE + unnest([0, 1]) AS day FROM sessions) other
        WHERE other.user_id = own.user_id AND other.day = own.timestamp::DATE
            AND other.timestamp < own.timestamp AND other.end_time >= own.timestamp
    )
)
SELECT
    s.user_id, start_time,
    max(end_time) AS end_time,
    count(*) AS sessions,
    count(*) FILTER (action_type IN ('DOWNLOAD', 'EXPORT')) AS exfil_actions
FROM sessions s ASOF JOIN starts ON s.user_id = starts.user_id AND s.timestamp >= start_time
GROUP BY s.user_id, start_time
HAVING (max(s.end_time) - INTERVAL 1 MICROSECOND)::DATE > start_time::DATE
