SELECT
    department,
    count(DISTINCT user_id) AS users,
    count(*) AS daily_rows,
    sum(daily_events)::BIGINT AS events,
    (SELECT count(*) FROM threat_scores s WHERE s.department IS NOT DISTINCT FROM d.department) AS scored_rows,
    (SELECT count(*) FROM threat_scores s
     WHERE s.department IS NOT DISTINCT FROM d.department AND s.threat_tier = 'CRITICAL') AS critical_rows,
    (SELECT max(threat_score) FROM threat_scores s
     WHERE s.department IS NOT DISTINCT FROM d.department) AS peak_threat_score
FROM user_daily_activity d
GROUP BY department
