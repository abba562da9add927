-- One row per scored day and signal, in hundredths.
SELECT
    user_id, position,
    coalesce(is_insider_threat = 1, false) AS labelled,
    unnest(['access_spike_score', 'off_hours_score', 'exfil_score', 'time_shift_score',
            'multi_location_score', 'failed_login_score']) AS signal,
    unnest([spike, night, exfil, shift, places, failures]) AS value
FROM exact_scores
