SELECT user_id, employee_name, department, date, week_number, failed_logins, failed_login_score
FROM threat_scores
