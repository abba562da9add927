SELECT user_id, employee_name, department, date, week_number, threat_score, threat_tier
FROM threat_scores s
WHERE NOT EXISTS (
    SELECT 1 FROM business_calendar c WHERE c.department = s.department AND s.date BETWEEN start_date AND end_date
)
