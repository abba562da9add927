SELECT * FROM score_export(access_logs := csv_ingest)
