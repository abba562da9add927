SELECT user_id, employee_name, department, date, week_number, daily_events, COLUMNS('_score$'), threat_tier
FROM threat_scores(access_logs := log_with_live_events)
WHERE date IN (SELECT date FROM live_events) AND date IN (SELECT date FROM closed_dates)
