WITH moments AS (
    SELECT
        if(a.labelled, 'Insider Threat', 'Normal User') AS user_group,
        a.signal AS signal_a,
        b.signal AS signal_b,
        count(*) AS scored_rows,
        (count(*) * sum(a.value * b.value) - sum(a.value) * sum(b.value))::DOUBLE AS ab,
        (count(*) * sum(a.value * a.value) - sum(a.value) * sum(a.value))::DOUBLE AS aa,
        (count(*) * sum(b.value * b.value) - sum(b.value) * sum(b.value))::DOUBLE AS bb
    FROM signal_values a JOIN signal_values b USING (user_id, position)
    WHERE a.signal < b.signal
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (ab, aa, bb), ab / nullif(sqrt(aa * bb), 0) AS correlation FROM moments
