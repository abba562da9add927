WITH final AS (
    SELECT DISTINCT ON (log_id) *
    FROM log_corrections
    WHERE log_id IS NOT NULL AND (change_type = 'DELETE' OR change_type = 'UPSERT' AND user_id IS NOT NULL)
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM access_logs WHERE log_id NOT IN (SELECT log_id FROM final)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM final WHERE change_type = 'UPSERT'
