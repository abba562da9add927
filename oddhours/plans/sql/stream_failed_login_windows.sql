SELECT
    user_id, window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS failures,
    if(count(*) >= 5, 2, 1.5)::DOUBLE AS failed_login_score
FROM (
    SELECT user_id, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM timely_events
    WHERE action_type = 'FAILED_LOGIN'
)
GROUP BY user_id, window_start
HAVING count(*) >= 3
