SELECT user_id, max(threat_score) AS peak, coalesce(bool_or(is_insider_threat = 1), false) AS labelled
FROM threat_scores
GROUP BY user_id
