SELECT * EXCLUDE (line_id, file_name, outcome) FROM judged_lines WHERE outcome = 'accepted'
