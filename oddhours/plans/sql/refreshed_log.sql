SELECT * FROM log_correction_merge(access_logs := log_with_feed)
