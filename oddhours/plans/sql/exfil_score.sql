SELECT user_id, employee_name, department, date, week_number, downloads, exports, baseline_exfil, exfil_score
FROM threat_scores
