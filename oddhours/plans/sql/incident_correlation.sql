WITH findings(user_id, start_time, end_time, kind) AS (
    SELECT user_id, timestamp, timestamp, 'travel' FROM impossible_travel
    UNION ALL SELECT user_id, timestamp, timestamp, 'concurrent' FROM concurrent_sessions
    UNION ALL SELECT user_id, timestamp, timestamp, 'staging' FROM staged_exports
    UNION ALL SELECT user_id, start_time, end_time, 'burst' FROM failed_login_bursts
    UNION ALL SELECT user_id, start_time, end_time, 'overnight' FROM overnight_sessions
), reaching AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY user_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM findings
), numbered AS (
    SELECT *, count(*) FILTER (start_time > reached + INTERVAL 24 HOUR)
        OVER (PARTITION BY user_id ORDER BY start_time) AS incident
    FROM reaching
), incidents AS (
    SELECT
        user_id, min(start_time) AS start_time, max(end_time) AS end_time,
        count(*) FILTER (kind = 'travel') AS travel_findings,
        count(*) FILTER (kind = 'concurrent') AS concurrent_findings,
        count(*) FILTER (kind = 'staging') AS staging_findings,
        count(*) FILTER (kind = 'burst') AS burst_findings,
        count(*) FILTER (kind = 'overnight') AS overnight_findings,
        count(DISTINCT kind)::INT AS kinds
    FROM numbered
    GROUP BY user_id, incident
)
SELECT i.*, max(threat_score) AS peak_threat_score
FROM incidents i LEFT JOIN threat_scores s ON s.user_id = i.user_id AND s.date BETWEEN start_time::DATE AND end_time::DATE
GROUP BY ALL
