SELECT
    user_id, employee_name, department, date, week_number,
    row_number() OVER (PARTITION BY user_id ORDER BY date, employee_name, department, week_number) AS history_rows,
    access_spike_score, off_hours_score, exfil_score, time_shift_score, multi_location_score, failed_login_score,
    threat_score, threat_tier
FROM threat_scores
QUALIFY history_rows >= 14
