SELECT user_id, employee_name, date, sum(tenths) / count(*) / 10 AS avg_score
FROM exact_scores
WHERE is_insider_threat = 1
GROUP BY ALL
