WITH users AS (
    SELECT lookback, user_id, max(tenths) AS peak, count(*) FILTER (tenths >= 700) AS critical,
           coalesce(bool_or(is_insider_threat = 1), false) AS labelled
    FROM scores_by_lookback
    GROUP BY lookback, user_id
), areas AS (
    SELECT lookback, sum(1 + sign(a.peak - b.peak)) / (2 * count(*)) AS auc
    FROM users a JOIN users b USING (lookback)
    WHERE a.labelled AND NOT b.labelled
    GROUP BY lookback
)
SELECT
    lookback,
    coalesce(sum(critical), 0)::BIGINT AS critical_rows,
    count(*) FILTER (labelled AND peak >= 700) AS true_positives,
    count(*) FILTER (NOT labelled AND peak >= 700) AS false_positives,
    count(*) FILTER (labelled AND peak < 700) AS false_negatives,
    auc
FROM (VALUES (7), (14), (28)) lookbacks(lookback)
LEFT JOIN users USING (lookback)
LEFT JOIN areas USING (lookback)
GROUP BY lookback, auc
