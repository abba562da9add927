SELECT * EXCLUDE (received_at, status), NULL::INT AS is_insider_threat
FROM stream_log_ingest
WHERE status = 'timely'
