SELECT e.log_id, e.user_id, e.timestamp, e.location, count(*) AS open_elsewhere
FROM access_logs e
JOIN (SELECT *, timestamp::DATE + unnest([0, 1]) AS day FROM sessions) s
    ON s.user_id = e.user_id AND s.day = e.timestamp::DATE
WHERE s.location <> e.location AND s.timestamp <= e.timestamp AND e.timestamp < s.end_time
GROUP BY ALL
