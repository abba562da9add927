SELECT user_id, count(DISTINCT date) FILTER (is_final AND unique_locations > 1) AS multi_location_days
FROM (SELECT *, date > max(date) OVER () - 14 AS is_final FROM threat_scores)
GROUP BY user_id
HAVING bool_or(is_insider_threat = 1)
