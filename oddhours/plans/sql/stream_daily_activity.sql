SELECT * EXCLUDE (is_insider_threat)
FROM user_daily_activity(access_logs := timely_events)
WHERE date IN (SELECT date FROM closed_dates)
