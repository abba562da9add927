SELECT user_id, employee_name, department, date, week_number, unique_locations, multi_location_score
FROM threat_scores
