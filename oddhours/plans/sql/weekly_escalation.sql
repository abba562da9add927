SELECT
    week_number,
    round(avg(tenths) FILTER (is_insider_threat = 1)) / 10 AS avg_threat_score_insiders,
    round(avg(tenths) FILTER (is_insider_threat = 0)) / 10 AS avg_threat_score_normal
FROM exact_scores
GROUP BY ALL
