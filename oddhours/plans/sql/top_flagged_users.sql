SELECT row_number() OVER (ORDER BY peak_threat_score DESC, user_id, employee_name)::INT AS place, *
FROM (
    SELECT user_id, employee_name, max(peak_threat_score) AS peak_threat_score,
           max(is_insider_threat) AS is_insider_threat
    FROM user_peak_scores
    GROUP BY ALL
)
QUALIFY place <= 10
