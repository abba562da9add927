SELECT
    user_id, employee_name, department, date, week_number,
    count(*) AS daily_events,
    sum(is_off_hours)::BIGINT AS off_hours_events,
    sign(sum(hour_of_day))
        * ((200 * abs(sum(hour_of_day)) + count(hour_of_day)) // (2 * count(hour_of_day))) / 100 AS avg_login_hour,
    count(*) FILTER (action_type = 'DOWNLOAD') AS downloads,
    count(*) FILTER (action_type = 'EXPORT') AS exports,
    count(*) FILTER (action_type = 'DELETE') AS deletes,
    count(*) FILTER (action_type = 'FAILED_LOGIN') AS failed_logins,
    max(session_duration_min) AS max_session_min,
    count(DISTINCT resource_accessed) AS unique_resources,
    count(DISTINCT location) AS unique_locations,
    max(is_insider_threat) AS is_insider_threat
FROM access_logs
GROUP BY ALL
