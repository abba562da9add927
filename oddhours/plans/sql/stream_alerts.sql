SELECT *
FROM rolling_score_alert(access_logs := log_with_live_events)
WHERE date IN (SELECT date FROM live_events) AND date IN (SELECT date FROM closed_dates)
