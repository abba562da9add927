SELECT user_id, employee_name, department, date, week_number, threat_score, threat_tier
FROM threat_scores
