SELECT DISTINCT date FROM timely_events WHERE date + INTERVAL 25 HOUR <= (SELECT max(timestamp) FROM timely_events)
