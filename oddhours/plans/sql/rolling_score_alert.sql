SELECT
    today.user_id, today.employee_name, today.department, today.date, today.week_number,
    today.tenths / 10 AS threat_score,
    sum(recent.tenths) / (10 * count(*)) AS rolling_score,
    sum(recent.tenths) > 400 * count(*) AS alert
FROM exact_scores today
JOIN exact_scores recent ON recent.user_id = today.user_id AND today.date - recent.date BETWEEN 0 AND 6
GROUP BY ALL
