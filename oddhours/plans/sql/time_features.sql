SELECT DISTINCT
    log_id, user_id, employee_name, department, role, timestamp,
    timestamp::DATE AS date,
    hour(timestamp)::INT AS hour_of_day,
    dayname(timestamp) AS day_of_week,
    week(timestamp)::INT AS week_number,
    resource_accessed, action_type, location, session_duration_min,
    (hour(timestamp) < 7 OR hour(timestamp) > 19)::INT AS is_off_hours,
    (isodow(timestamp) > 5)::INT AS is_weekend
FROM siem_feed
