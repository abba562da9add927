SELECT
    s.user_id, s.employee_name, s.department, s.date, s.week_number, e.action_type, s.threat_score,
    count(*) AS events, count(DISTINCT e.resource_accessed) AS resources, min(e.log_id) AS first_log_id,
    (SELECT min(date) FROM access_logs own WHERE own.user_id = s.user_id) AS active_since
FROM threat_scores s
JOIN access_logs e ON e.user_id = s.user_id
    AND e.employee_name IS NOT DISTINCT FROM s.employee_name AND e.department IS NOT DISTINCT FROM s.department
    AND e.date IS NOT DISTINCT FROM s.date AND e.week_number IS NOT DISTINCT FROM s.week_number
WHERE s.threat_score >= 40
GROUP BY 1, 2, 3, 4, 5, 6, 7
