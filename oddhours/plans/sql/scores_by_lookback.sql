-- Signals in hundredths and the score in tenths, in 128-bit integers throughout.
WITH distances AS (
    SELECT
        *,
        greatest(n * daily_events - event_sum, 0) AS rise,
        hour_n * hour - hour_sum AS drift,
        downloads + exports AS taken
    FROM history_sums
    WHERE n > 0
), signals AS (
    SELECT
        lookback, position, user_id, employee_name, department, date, week_number, is_insider_threat,
        CASE WHEN event_spread = 0 THEN 0
             ELSE (floor(sqrt(least(40000 * (n - 1) * rise * rise // (n * event_spread), 1000000)))::INT + 1) // 2
        END AS spike,
        CASE WHEN off_hours_events IS NULL THEN 500
             WHEN 5 * off_sum > off_n
             THEN least(sign(off_hours_events)
                        * ((200 * abs(off_hours_events) * off_n + off_sum) // (2 * off_sum)), 500)
             ELSE least(80 * off_hours_events, 500)
        END AS night,
        least(if(10 * exfil_sum > 3 * n, (200 * taken * n + exfil_sum) // (2 * exfil_sum), 60 * taken), 500) AS exfil,
        CASE WHEN coalesce(hour_spread, 0) = 0 THEN 0
             WHEN hour IS NULL THEN 500
             ELSE (floor(sqrt(least(40000 * (hour_n - 1) * drift * drift // (hour_n * hour_spread),
                                    1000000)))::INT + 1) // 2
        END AS shift,
        150 * (unique_locations > 1)::INT AS places,
        [0, 80, 80, 150, 150, 200][1 + least(failed_logins, 5)] AS failures
    FROM distances
), weighted AS (
    SELECT *, 4 * spike + 5 * night + 6 * exfil + 3 * shift + places * 10 // 3 + failures * 5 // 2 AS points
    FROM signals
)
SELECT *, least(sign(points) * ((abs(points) + 5) // 10), 1000)::BIGINT AS tenths FROM weighted
