WITH held AS (
    SELECT *, coalesce(peak >= 70, false) OR user_id IN (SELECT user_id FROM watch_cases WHERE closed_at IS NULL) AS on_hold
    FROM user_daily_activity LEFT JOIN user_peaks USING (user_id)
), judged AS (
    SELECT *, NOT on_hold AND coalesce(max(date) OVER () - date >= 30, false) AS is_purged FROM held
)
SELECT
    user_id, on_hold,
    sum(if(is_purged, 0, daily_events))::BIGINT AS kept_events,
    sum(if(is_purged, daily_events, 0))::BIGINT AS purged_events,
    count(*) FILTER (is_purged) AS summary_rows,
    peak AS peak_threat_score
FROM judged
GROUP BY ALL
