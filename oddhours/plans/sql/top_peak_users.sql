SELECT row_number() OVER (ORDER BY peak_threat_score DESC, user_id, employee_name, department)::INT AS place, *
FROM user_peak_scores
QUALIFY place <= 10
