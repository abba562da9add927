SELECT *, count(DISTINCT user_id) OVER (PARTITION BY peak_tier) AS tier_users
FROM (
    SELECT user_id, employee_name, max(peak_threat_score) AS peak_threat_score,
           arg_max(peak_tier, peak_threat_score) AS peak_tier
    FROM user_peak_scores
    GROUP BY ALL
)
