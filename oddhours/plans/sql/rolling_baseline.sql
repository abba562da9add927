SELECT
    user_id, employee_name, department, date, week_number, daily_events, off_hours_events, avg_login_hour,
    downloads, exports, deletes, failed_logins, max_session_min, unique_resources, unique_locations,
    is_insider_threat,
    event_sum / n AS baseline_avg_events,
    off_sum / off_n AS baseline_off_hours,
    exfil_sum / n AS baseline_exfil,
    sqrt(event_spread / nullif(n * (n - 1), 0)) AS stddev_events,
    hour_sum / (100 * hour_n) AS baseline_avg_hour,
    sqrt(hour_spread / nullif(hour_n * (hour_n - 1), 0)) / 100 AS stddev_hour
FROM history_sums
WHERE lookback = 14
