SELECT user_id, employee_name, department, date, week_number, daily_events, baseline_avg_events, stddev_events,
       access_spike_score
FROM threat_scores
