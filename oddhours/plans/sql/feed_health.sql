WITH timed AS (
    SELECT
        *,
        if(status IN ('timely', 'late'), epoch_us(received_at) - epoch_us(timestamp), NULL) AS delay,
        nullif(epoch_us(received_at) - epoch_us(lag(received_at) OVER by_receipt), 0) AS silence
    FROM stream_log_ingest JOIN (SELECT log_id, count(*) AS copies FROM siem_feed GROUP BY log_id) USING (log_id)
    WINDOW by_receipt AS (PARTITION BY location ORDER BY received_at)
)
SELECT
    location, received_at::DATE AS received_date, sum(copies)::BIGINT AS deliveries, count(*) AS events,
    count(*) FILTER (status = 'timely') AS timely, count(*) FILTER (status = 'late') AS late,
    count(*) FILTER (status = 'future') AS future, count(*) FILTER (status = 'incomplete') AS incomplete,
    list(delay ORDER BY delay)[(50 * count(delay) + 99) // 100] / 1e6 AS p50_delay_sec,
    list(delay ORDER BY delay)[(99 * count(delay) + 99) // 100] / 1e6 AS p99_delay_sec,
    max(silence) / 1e6 AS longest_silence_sec
FROM timed
GROUP BY ALL
