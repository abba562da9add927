SELECT
    today.user_id, today.employee_name, today.department, today.date, today.week_number,
    count(past.date) AS history_rows,
    sum(past.daily_events) / history_rows AS baseline_avg_events,
    sum(past.off_hours_events) / count(past.off_hours_events) AS baseline_off_hours,
    sum(past.downloads + past.exports) / history_rows AS baseline_exfil,
    sqrt((history_rows * sum(past.daily_events * past.daily_events) - sum(past.daily_events) * sum(past.daily_events))
         / nullif(history_rows * (history_rows - 1), 0)) AS stddev_events,
    sum(hour) / (100 * count(hour)) AS baseline_avg_hour,
    sqrt((count(hour) * sum(hour * hour) - sum(hour) * sum(hour)) / nullif(count(hour) * (count(hour) - 1), 0)) / 100
        AS stddev_hour
FROM user_daily_activity today
LEFT JOIN (SELECT *, round(avg_login_hour * 100)::HUGEINT AS hour FROM user_daily_activity) past
    ON past.user_id = today.user_id AND past.date >= today.date - 14 AND past.date < today.date
GROUP BY 1, 2, 3, 4, 5
