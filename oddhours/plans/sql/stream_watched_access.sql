SELECT log_id, user_id, timestamp, resource_accessed, action_type, min(case_id) AS case_id
FROM siem_feed JOIN watch_cases USING (user_id) JOIN resource_catalog USING (resource_accessed)
WHERE is_sensitive AND timestamp >= opened_at AND (closed_at IS NULL OR timestamp < closed_at)
GROUP BY ALL
