SELECT
    if(is_insider_threat = 1, 'Insider Threat', 'Normal User') AS user_group,
    count(DISTINCT user_id) AS user_count,
    round(sum(tenths) / count(*)) / 10 AS avg_daily_score,
    max(tenths) / 10 AS max_daily_score,
    min(tenths) / 10 AS min_daily_score
FROM exact_scores
GROUP BY ALL
