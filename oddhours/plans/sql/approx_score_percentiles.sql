SELECT
    department,
    count(*) AS scored_rows,
    min(threat_score) FILTER (share >= 0.5) AS p50,
    min(threat_score) FILTER (share >= 0.9) AS p90,
    min(threat_score) FILTER (share >= 0.99) AS p99,
    max(threat_score) AS max_score
FROM (SELECT *, cume_dist() OVER (PARTITION BY department ORDER BY threat_score) AS share FROM threat_scores)
GROUP BY ALL
