WITH keys AS (
    SELECT log_id, user_id FROM access_logs UNION ALL SELECT log_id, user_id FROM siem_feed
)
SELECT 'duplicate_log_id' AS rule, count(*) - count(DISTINCT log_id) AS violations FROM keys
UNION ALL SELECT 'null_user_id', count(*) FROM keys WHERE user_id IS NULL
UNION ALL SELECT 'null_date', count(*) FROM access_logs WHERE date IS NULL
UNION ALL SELECT 'off_hours_flag', count(*) FROM access_logs
          WHERE is_off_hours <> (hour_of_day NOT BETWEEN 7 AND 19)::INT
UNION ALL SELECT 'weekend_flag', count(*) FROM access_logs WHERE is_weekend <> (isodow(date) > 5)::INT
UNION ALL SELECT 'time_mismatch', count(*) FROM access_logs
          WHERE date <> timestamp::DATE OR hour_of_day <> hour(timestamp)
UNION ALL SELECT 'split_day', count(*)
          FROM (SELECT 1 FROM user_daily_activity GROUP BY user_id, date HAVING count(date) > 1)
UNION ALL SELECT 'null_signal_input', count(*) FROM user_daily_activity
          WHERE off_hours_events IS NULL OR avg_login_hour IS NULL
