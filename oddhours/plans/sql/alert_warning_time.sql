SELECT
    user_id,
    (SELECT min(date) FROM rolling_score_alert a WHERE a.user_id = c.user_id AND alert) AS first_alert_date,
    first_critical_date,
    (SELECT (first_critical_date - min(date))::INT FROM rolling_score_alert a WHERE a.user_id = c.user_id AND alert)
        AS warning_days
FROM threshold_crossings c
WHERE flagged
