WITH flagged_events AS (
    SELECT * FROM access_logs WHERE user_id IN (SELECT user_id FROM user_peaks WHERE peak >= 70)
), reached AS (
    SELECT user_id, category, count(DISTINCT log_id) AS events, max(date) AS last_used,
           count(DISTINCT log_id) FILTER (action_type IN ('DOWNLOAD', 'EXPORT')) AS exfil_actions
    FROM flagged_events JOIN resource_catalog USING (resource_accessed)
    WHERE is_sensitive AND category IS NOT NULL
    GROUP BY ALL
), grants AS (
    SELECT DISTINCT user_id, category, true AS granted
    FROM flagged_events JOIN role_grants USING (role)
    WHERE category IN (SELECT category FROM resource_catalog WHERE is_sensitive)
)
SELECT user_id, category, coalesce(granted, false) AS granted, coalesce(events, 0) AS events,
       coalesce(exfil_actions, 0) AS exfil_actions, last_used
FROM reached FULL JOIN grants USING (user_id, category)
