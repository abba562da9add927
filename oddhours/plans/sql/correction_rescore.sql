WITH sides AS (
    SELECT *, true AS is_old FROM threat_scores
    UNION ALL
    SELECT *, false FROM threat_scores(access_logs := log_correction_merge)
)
SELECT
    user_id, employee_name, department, date, week_number,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_old) THEN 'removed' ELSE 'added' END AS outcome,
    max(threat_score) FILTER (is_old) AS old_score,
    max(threat_tier) FILTER (is_old) AS old_tier,
    max(threat_score) FILTER (NOT is_old) AS new_score,
    max(threat_tier) FILTER (NOT is_old) AS new_tier
FROM sides
GROUP BY 1, 2, 3, 4, 5
HAVING old_score IS DISTINCT FROM new_score
