-- The timely events of days that the stored log does not cover.
SELECT * FROM timely_events WHERE date > (SELECT coalesce(max(date), '-infinity') FROM access_logs)
