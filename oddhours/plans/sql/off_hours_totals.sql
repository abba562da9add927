SELECT user_id, employee_name, sum(off_hours_events)::BIGINT AS total_off_hours_events
FROM threat_scores
WHERE is_insider_threat = 1
GROUP BY ALL
