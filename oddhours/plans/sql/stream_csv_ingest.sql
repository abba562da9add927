SELECT date, count(*) AS events, count(DISTINCT user_id) AS users, min(log_id) AS min_log_id,
       max(log_id) AS max_log_id
FROM csv_ingest
GROUP BY date
