SELECT
    user_id, employee_name, department, date, week_number, daily_events, off_hours_events, avg_login_hour,
    downloads, exports, deletes, failed_logins, unique_resources, unique_locations, max_session_min,
    baseline_avg_events, baseline_off_hours, baseline_exfil, COLUMNS('_score$'), threat_tier, is_insider_threat
FROM threat_scores
