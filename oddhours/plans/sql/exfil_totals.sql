SELECT user_id, employee_name, sum(downloads + exports)::BIGINT AS total_exfil_actions
FROM threat_scores
WHERE is_insider_threat = 1
GROUP BY ALL
