SELECT
    threshold,
    (SELECT count(*) FROM user_peaks WHERE labelled AND peak >= threshold) AS true_positives,
    (SELECT count(*) FROM user_peaks WHERE NOT labelled AND peak >= threshold) AS false_positives,
    (SELECT count(*) FROM user_peaks WHERE labelled AND peak < threshold) AS false_negatives,
    (SELECT count(*) FROM user_peaks WHERE NOT labelled AND peak < threshold) AS true_negatives,
    (SELECT sum(labelled::INT) / count(*) FROM user_peaks WHERE peak >= threshold) AS precision,
    (SELECT sum((peak >= threshold)::INT) / count(*) FROM user_peaks WHERE labelled) AS recall
FROM (VALUES (20), (40), (70)) thresholds(threshold)
