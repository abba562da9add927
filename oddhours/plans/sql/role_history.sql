WITH linked AS (
    SELECT *, lag(role) OVER (PARTITION BY user_id ORDER BY timestamp, log_id) AS role_before
    FROM access_logs
    WHERE timestamp IS NOT NULL AND role IS NOT NULL
), numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (role != role_before) OVER so_far AS period,
        last_value(nullif(role_before, role) IGNORE NULLS) OVER so_far AS previous_role
    FROM linked
    WINDOW so_far AS (PARTITION BY user_id ORDER BY timestamp, log_id)
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM resource_catalog c JOIN role_grants g USING (category)
        WHERE c.resource_accessed = e.resource_accessed AND g.role = e.previous_role
            AND NOT EXISTS (SELECT 1 FROM role_grants own WHERE own.role = e.role AND own.category = c.category)
    ) AS is_leftover
    FROM numbered e
)
SELECT
    user_id, period, role, previous_role, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY user_id ORDER BY period) AS valid_to,
    count(*) AS events, count(*) FILTER (is_leftover) AS leftover_events,
    max(timestamp) FILTER (is_leftover) AS last_leftover_at
FROM judged
GROUP BY user_id, period, role, previous_role
