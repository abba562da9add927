SELECT
    min(peak) FILTER (labelled) AS min_insider_peak,
    max(peak) FILTER (NOT labelled) AS max_normal_peak,
    round(min_insider_peak - max_normal_peak, 1) AS gap_points,
    sqrt((count(*) * sum(tenths * tenths) - sum(tenths) * sum(tenths)) / nullif(count(*) * (count(*) - 1), 0))
        / 10 AS peak_stddev,
    gap_points / nullif(peak_stddev, 0) AS gap_stddevs
FROM (SELECT *, round(peak * 10)::HUGEINT AS tenths FROM user_peaks)
