SELECT *
FROM rapid_location_change(access_logs := timely_events)
WHERE timestamp::DATE IN (SELECT date FROM closed_dates)
