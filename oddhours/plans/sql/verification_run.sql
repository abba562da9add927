WITH observations(check_name, observed) AS (
    SELECT 'load', total_logs::DOUBLE FROM log_profile
    UNION ALL
    SELECT 'ranking', avg(coalesce(is_insider_threat = 1, false)::INT)
    FROM top_peak_users WHERE place <= (SELECT insider_threat_users FROM log_profile)
    UNION ALL
    SELECT 'separation', max(max_daily_score) FROM population_separation WHERE user_group = 'Normal User'
    UNION ALL
    SELECT 'escalation', round(final.avg_threat_score_insiders - opening.avg_threat_score_insiders, 1)
    FROM log_profile
    LEFT JOIN weekly_escalation opening ON opening.week_number = week(start_date)
    LEFT JOIN weekly_escalation final ON final.week_number = week(end_date)
)
SELECT *, coalesce(CASE check_name WHEN 'ranking' THEN observed = 1
                                   WHEN 'separation' THEN observed < 70
                                   ELSE observed > 0 END, false) AS passed
FROM observations
