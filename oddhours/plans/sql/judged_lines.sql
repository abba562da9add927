-- Every CSV line with its typed values and its outcome.
WITH split AS (
    SELECT *, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM log_csv_lines
), typed AS (
    SELECT *, [if(regexp_full_match(field, '-?[0-9]+'), try_cast(field AS BIGINT), NULL) FOR field IN f] AS n
    FROM split
), events AS (
    SELECT
        line_id, file_name, line, f,
        n[1] AS log_id, f[2] AS user_id, f[3] AS employee_name, f[4] AS department, f[5] AS role,
        if(strftime(try_cast(f[6] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[6] AND f[6] SIMILAR TO '\d{4}-.*'
           AND f[6] >= '0001', try_cast(f[6] AS TIMESTAMP), NULL) AS timestamp,
        if(strftime(try_cast(f[7] AS DATE), '%Y-%m-%d') = f[7] AND f[7] SIMILAR TO '\d{4}-.*'
           AND f[7] >= '0001', try_cast(f[7] AS DATE), NULL) AS date,
        try_cast(n[8] AS INT) AS hour_of_day, f[9] AS day_of_week, try_cast(n[10] AS INT) AS week_number,
        f[11] AS resource_accessed, f[12] AS action_type, f[13] AS location,
        try_cast(n[14] AS INT) AS session_duration_min, try_cast(n[15] AS INT) AS is_off_hours,
        try_cast(n[16] AS INT) AS is_weekend, try_cast(n[17] AS INT) AS is_insider_threat
    FROM typed
), checked AS (
    SELECT * EXCLUDE (f, line), CASE
        WHEN line IN ('', 'log_id,user_id,employee_name,department,role,timestamp,date,hour_of_day,day_of_week,'
            || 'week_number,resource_accessed,action_type,location,session_duration_min,is_off_hours,is_weekend,'
            || 'is_insider_threat') THEN 'skipped'
        WHEN NOT regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){17}') THEN 'malformed'
        WHEN [f[i] IS NULL FOR i IN [1, 6, 7, 8, 10, 14, 15, 16, 17]] <> [
            log_id IS NULL, timestamp IS NULL, date IS NULL, hour_of_day IS NULL, week_number IS NULL,
            session_duration_min IS NULL, is_off_hours IS NULL, is_weekend IS NULL, is_insider_threat IS NULL
        ] THEN 'bad_value'
        WHEN log_id IS NULL OR user_id IS NULL THEN 'missing_key'
    END AS fault
    FROM events
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(line_id = min(line_id) OVER (PARTITION BY log_id, fault), 'accepted', 'duplicate_key'))
           AS outcome
FROM checked
