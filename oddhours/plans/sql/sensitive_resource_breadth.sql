SELECT
    if(labelled, 'Insider Threat', 'Normal User') AS user_group,
    count(*) AS user_count,
    sum(breadth) / count(*) AS avg_categories,
    max(breadth) AS max_categories
FROM (
    SELECT bool_or(is_insider_threat = 1) AS labelled, count(DISTINCT category) FILTER (is_sensitive) AS breadth
    FROM access_logs LEFT JOIN resource_catalog USING (resource_accessed)
    GROUP BY user_id
)
GROUP BY 1
