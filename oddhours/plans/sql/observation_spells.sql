WITH days AS (
    SELECT user_id, date, date - lag(date) OVER (PARTITION BY user_id ORDER BY date) - 1 AS idle
    FROM (SELECT DISTINCT user_id, date FROM access_logs WHERE date IS NOT NULL)
)
SELECT
    day.user_id,
    start.date AS start_date,
    max(day.date) AS end_date,
    count(*) AS active_days,
    start.idle::INT AS idle_days_before,
    list(day.date ORDER BY day.date)[15] AS scoring_start_date
FROM days day
ASOF JOIN (SELECT * FROM days WHERE idle IS NULL OR idle >= 14) start
    ON day.user_id = start.user_id AND day.date >= start.date
GROUP BY day.user_id, start.date, start.idle
