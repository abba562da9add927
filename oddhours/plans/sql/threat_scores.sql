SELECT
    b.*,
    spike / 100 AS access_spike_score,
    night / 100 AS off_hours_score,
    exfil / 100 AS exfil_score,
    shift / 100 AS time_shift_score,
    places / 100 AS multi_location_score,
    failures / 100 AS failed_login_score,
    tenths / 10 AS threat_score,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][1 + (tenths >= 200)::INT + (tenths >= 400)::INT + (tenths >= 700)::INT]
        AS threat_tier
FROM rolling_baseline b
JOIN exact_scores s ON s.user_id = b.user_id
    AND s.employee_name IS NOT DISTINCT FROM b.employee_name
    AND s.department IS NOT DISTINCT FROM b.department
    AND s.date IS NOT DISTINCT FROM b.date
    AND s.week_number IS NOT DISTINCT FROM b.week_number
