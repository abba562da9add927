WITH judged AS (
    SELECT
        department, n,
        daily_events * count(*) OVER same_date >= 2 * sum(daily_events) OVER same_date AS population,
        daily_events * n >= 2 * event_sum AS personal
    FROM history_sums
    WHERE lookback = 14 AND date IS NOT NULL
    WINDOW same_date AS (PARTITION BY date)
)
SELECT
    department,
    count(*) AS scored_rows,
    count(*) FILTER (population) AS population_flags,
    count(*) FILTER (personal) AS personal_flags,
    count(*) FILTER (population AND personal) AS both_flags
FROM judged
WHERE n > 0
GROUP BY department
