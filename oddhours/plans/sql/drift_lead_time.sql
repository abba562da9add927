WITH first_high AS (
    SELECT user_id, min(position) AS high_position, min(date) AS first_high_date
    FROM exact_scores
    WHERE date IS NOT NULL AND tenths >= 400
    GROUP BY user_id
), last_calm AS (
    SELECT user_id, first_high_date,
           coalesce(max(position) FILTER (tenths < 200 AND position < high_position), 0) AS calm_position
    FROM first_high JOIN exact_scores USING (user_id)
    GROUP BY user_id, first_high_date
)
SELECT user_id, min(date) AS onset_date, first_high_date, (first_high_date - min(date))::INT AS lead_days
FROM last_calm JOIN exact_scores USING (user_id)
WHERE position > calm_position
GROUP BY user_id, first_high_date
