WITH maxima(signal, maximum) AS (
    VALUES ('access_spike_score', 500), ('off_hours_score', 500), ('exfil_score', 500),
           ('time_shift_score', 500), ('multi_location_score', 150), ('failed_login_score', 200)
), totals AS (
    SELECT
        signal, maximum,
        sum(value) FILTER (labelled) AS insider_sum, count(*) FILTER (labelled) AS insider_days,
        sum(value) FILTER (NOT labelled) AS normal_sum, count(*) FILTER (NOT labelled) AS normal_days
    FROM maxima LEFT JOIN signal_values USING (signal)
    GROUP BY signal, maximum
)
SELECT
    signal,
    insider_sum / (100 * insider_days) AS avg_insider,
    normal_sum / (100 * normal_days) AS avg_normal,
    (insider_sum * normal_days - normal_sum * insider_days) / (maximum * insider_days * normal_days) AS gap,
    row_number() OVER (ORDER BY gap DESC NULLS LAST, signal)::INT AS place
FROM totals
