SELECT
    user_id,
    count(*) FILTER (NOT recent) AS rows_before,
    count(*) FILTER (recent) AS rows_recent,
    sum(daily_events) FILTER (NOT recent) / rows_before AS events_before,
    sum(daily_events) FILTER (recent) / rows_recent AS events_recent,
    events_recent / nullif(events_before, 0) AS events_ratio,
    sum(off_hours_events) FILTER (NOT recent) / count(off_hours_events) FILTER (NOT recent) AS off_hours_before,
    sum(off_hours_events) FILTER (recent) / count(off_hours_events) FILTER (recent) AS off_hours_recent,
    off_hours_recent / nullif(off_hours_before, 0) AS off_hours_ratio,
    sum(downloads + exports) FILTER (NOT recent) / rows_before AS exfil_before,
    sum(downloads + exports) FILTER (recent) / rows_recent AS exfil_recent,
    exfil_recent / nullif(exfil_before, 0) AS exfil_ratio
FROM (SELECT *, date > max(date) OVER () - 30 AS recent FROM user_daily_activity WHERE date IS NOT NULL)
GROUP BY user_id
