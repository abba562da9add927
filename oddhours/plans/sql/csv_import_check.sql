SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'missing_key') AS missing_key,
    count(*) FILTER (outcome = 'duplicate_key') AS duplicate_key,
    min(line_id) FILTER (outcome NOT IN ('skipped', 'accepted')) AS first_bad_line_id,
    skipped + accepted = line_count AS imported,
    if(imported, accepted, 0) AS rows_loaded
FROM judged_lines
GROUP BY file_name
