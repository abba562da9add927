WITH in_role AS (
    SELECT *, date_trunc('quarter', date)::DATE AS quarter_start
    FROM access_logs
    WHERE date IS NOT NULL AND role IS NOT NULL
), touched AS (
    SELECT quarter_start, user_id, role, category, count(DISTINCT log_id) AS events, max(date) AS last_used
    FROM in_role JOIN resource_catalog USING (resource_accessed)
    GROUP BY ALL
), granted AS (
    SELECT DISTINCT quarter_start, user_id, role, category, true AS is_granted
    FROM in_role JOIN role_grants USING (role)
)
SELECT quarter_start, user_id, role, category, coalesce(events, 0) AS events, last_used,
       CASE WHEN last_used IS NULL THEN 'unused' WHEN is_granted THEN 'used' ELSE 'ungranted' END AS status
FROM touched FULL JOIN granted USING (quarter_start, user_id, role, category)
WHERE category IS NOT NULL
