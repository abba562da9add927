SELECT dataset, row_count, round(coalesce(total, 0)::DOUBLE, 6) AS measure_total
FROM (
    SELECT 'score_timeline', count(*), sum(avg_score) FROM score_timeline
    UNION ALL SELECT 'access_heatmap', count(*), sum(events) FROM access_heatmap
    UNION ALL SELECT 'off_hours_totals', count(*), sum(total_off_hours_events) FROM off_hours_totals
    UNION ALL SELECT 'exfil_totals', count(*), sum(total_exfil_actions) FROM exfil_totals
    UNION ALL SELECT 'tier_distribution', count(*), sum(peak_threat_score) FROM tier_distribution
    UNION ALL SELECT 'top_flagged_users', count(*), sum(peak_threat_score) FROM top_flagged_users
) totals(dataset, row_count, total)
