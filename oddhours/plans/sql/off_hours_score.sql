SELECT user_id, employee_name, department, date, week_number, off_hours_events, baseline_off_hours, off_hours_score
FROM threat_scores
