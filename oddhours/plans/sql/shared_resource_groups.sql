WITH RECURSIVE takers AS (
    SELECT DISTINCT user_id, resource_accessed
    FROM access_logs
    WHERE action_type IN ('DOWNLOAD', 'EXPORT') AND is_off_hours = 1 AND resource_accessed IN (
        SELECT resource_accessed FROM access_logs GROUP BY ALL HAVING count(DISTINCT user_id) <= 10
    )
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM takers a JOIN takers b USING (resource_accessed)
    WHERE a.user_id <> b.user_id
), reach AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
)
SELECT reach.user_id, min(other) AS group_id, count(*) AS group_users, count(*) FILTER (peak >= 70) AS critical_users
FROM reach LEFT JOIN user_peaks ON user_peaks.user_id = other
GROUP BY reach.user_id
