SELECT
    user_id, employee_name, department,
    max(threat_score) AS peak_threat_score,
    arg_max(threat_tier, threat_score) AS peak_tier,
    max(threat_tier) AS peak_tier_lexical,
    max(is_insider_threat) AS is_insider_threat
FROM threat_scores
GROUP BY ALL
