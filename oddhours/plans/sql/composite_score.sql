SELECT
    user_id, employee_name, department, date, week_number,
    tenths / 10 AS threat_score,
    4 * spike / 100 AS access_spike_points,
    5 * night / 100 AS off_hours_points,
    6 * exfil / 100 AS exfil_points,
    3 * shift / 100 AS time_shift_points,
    places / 30 AS multi_location_points,
    failures / 40 AS failed_login_points
FROM exact_scores
