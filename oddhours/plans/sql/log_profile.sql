SELECT
    count(*) AS total_logs,
    count(DISTINCT user_id) AS unique_users,
    sum(is_insider_threat)::BIGINT AS insider_threat_logs,
    count(DISTINCT user_id) FILTER (is_insider_threat = 1) AS insider_threat_users,
    min(date) AS start_date,
    max(date) AS end_date
FROM access_logs
