SELECT
    merged.*,
    added.daily_events AS added_events,
    if(EXISTS (
        SELECT 1 FROM user_daily_activity stored
        WHERE (stored.user_id, stored.employee_name, stored.department, stored.date, stored.week_number)
            IS NOT DISTINCT FROM (added.user_id, added.employee_name, added.department, added.date, added.week_number)
    ), 'updated', 'inserted') AS outcome
FROM user_daily_activity(access_logs := log_with_feed) merged
JOIN user_daily_activity(access_logs := added_events) added
    ON (merged.user_id, merged.employee_name, merged.department, merged.date, merged.week_number)
    IS NOT DISTINCT FROM (added.user_id, added.employee_name, added.department, added.date, added.week_number)
