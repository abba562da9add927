WITH queue AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY date, department ORDER BY tenths DESC, user_id, employee_name, week_number)
            AS place,
        [4 * spike, 6 * exfil, failures * 5 // 2, places * 10 // 3, 5 * night, 3 * shift] AS terms
    FROM exact_scores
    WHERE date IS NOT NULL AND tenths >= 400
)
SELECT
    user_id, employee_name, department, date, week_number,
    place::INT AS place,
    tenths / 10 AS threat_score,
    if(tenths >= 700, 'CRITICAL', 'HIGH') AS threat_tier,
    ['access_spike_score', 'exfil_score', 'failed_login_score', 'multi_location_score', 'off_hours_score',
     'time_shift_score'][list_position(terms, list_max(terms))] AS leading_signal,
    list_max(terms) / 100 AS leading_points
FROM queue
WHERE place <= 10
