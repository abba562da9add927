SELECT
    count(*) AS flagged_days,
    count(*) FILTER (exfil_score > 1 AND off_hours_events > 0) AS overlap_days,
    overlap_days / nullif(flagged_days, 0) AS overlap_share
FROM threat_scores
WHERE threat_score >= 40
