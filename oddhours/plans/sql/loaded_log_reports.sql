SELECT
    row_number() OVER (ORDER BY user_id, date, employee_name, department, week_number) AS position,
    user_id, employee_name, department, date, week_number, daily_events, threat_score, threat_tier
FROM threat_scores(access_logs := log_with_csv)
