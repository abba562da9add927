-- All columns of the backtest but the probability.
WITH cutoffs AS (
    SELECT max(date) - unnest(range(14, max(date) - min(date) + 1, 7))::INT AS cutoff FROM threat_scores
), outcomes AS (
    SELECT
        cutoff, user_id,
        max(threat_score) FILTER (cutoff - date BETWEEN 0 AND 13) AS recent_peak,
        bool_or(threat_score >= 70 AND date <= cutoff) AS already_critical,
        bool_or(threat_score >= 70 AND date > cutoff) AS escalated
    FROM cutoffs JOIN threat_scores ON date <= cutoff + 14
    GROUP BY ALL
    HAVING recent_peak IS NOT NULL
)
SELECT *, (
    SELECT count(*) FROM outcomes past WHERE past.cutoff <= o.cutoff - 14 AND past.escalated AND NOT past.already_critical
) AS earlier_cases
FROM outcomes o
