SELECT user_id, employee_name, department, date, week_number, avg_login_hour, baseline_avg_hour, stddev_hour,
       time_shift_score
FROM threat_scores
