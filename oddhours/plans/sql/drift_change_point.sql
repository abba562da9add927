WITH cuts AS (
    SELECT
        cut.user_id,
        cut.date AS change_date,
        count(*) FILTER (day.position < cut.position) AS rows_before,
        count(*) FILTER (day.position >= cut.position) AS rows_after,
        sum(day.tenths) FILTER (day.position < cut.position) AS sum_before,
        sum(day.tenths) FILTER (day.position >= cut.position) AS sum_after
    FROM exact_scores cut JOIN exact_scores day USING (user_id)
    WHERE day.date IS NOT NULL
    GROUP BY cut.user_id, cut.date, cut.position
), rises AS (
    SELECT *, sum_after * rows_before - sum_before * rows_after AS rise, rows_before * rows_after AS pairs
    FROM cuts
    WHERE rows_before >= 5 AND rows_after >= 5 AND rise > 0
)
SELECT user_id, change_date, rows_before, rows_after,
       sum_before / (10 * rows_before) AS mean_before, sum_after / (10 * rows_after) AS mean_after
FROM rises own
WHERE NOT EXISTS (
    SELECT 1 FROM rises other
    WHERE other.user_id = own.user_id AND other.rise * other.rise * own.pairs > own.rise * own.rise * other.pairs
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rows_before) = 1
