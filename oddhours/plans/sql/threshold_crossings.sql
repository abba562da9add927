SELECT
    user_id,
    min(date) FILTER (threat_score >= 20) AS first_medium_date,
    min(date) FILTER (threat_score >= 40) AS first_high_date,
    min(date) FILTER (threat_score >= 70) AS first_critical_date,
    first_critical_date IS NOT NULL AS flagged
FROM threat_scores
GROUP BY user_id
