SELECT DISTINCT ON (user_id)
    user_id, date, daily_events, threat_score, threat_tier, date NOT IN (SELECT date FROM closed_dates) AS provisional
FROM (
    SELECT * FROM threat_scores(access_logs := log_with_live_events)
    UNION ALL BY NAME
    SELECT * FROM user_daily_activity(access_logs := log_with_live_events)
)
WHERE date IN (SELECT date FROM live_events)
ORDER BY date DESC, employee_name DESC NULLS FIRST, department DESC NULLS FIRST, threat_score NULLS LAST
