WITH kept AS (
    SELECT user_id, date, tenths, sum(tenths) OVER week / (10 * count(*) OVER week) AS rolling
    FROM exact_scores s
    WHERE position > 14 AND date IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM business_calendar c
        WHERE c.department = s.department AND s.date BETWEEN start_date AND end_date
    )
    WINDOW week AS (PARTITION BY user_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
), alerting AS (
    SELECT
        *,
        (SELECT max(date) FROM kept o WHERE o.user_id = k.user_id AND o.date < k.date AND rolling <= 40) AS last_calm,
        (SELECT max(date) FROM kept o WHERE o.user_id = k.user_id) AS last_date
    FROM kept k
    WHERE rolling > 40
)
SELECT
    user_id,
    min(date) AS start_date,
    max(date) AS end_date,
    count(DISTINCT date) AS alert_days,
    max(tenths) / 10 AS peak_threat_score,
    max(rolling) AS peak_rolling_score,
    max(date) = last_date AS ongoing
FROM alerting
GROUP BY user_id, last_calm, last_date
