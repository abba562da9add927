WITH placed AS (
    SELECT log_id, user_id, timestamp, location, latitude, longitude,
           row_number() OVER (PARTITION BY user_id ORDER BY timestamp, log_id) AS position
    FROM access_logs JOIN site_locations USING (location)
    WHERE timestamp IS NOT NULL AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
), journeys AS (
    SELECT
        b.log_id, b.user_id, b.timestamp, b.location,
        a.log_id AS previous_log_id, a.timestamp AS previous_timestamp, a.location AS previous_location,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))) AS distance_km,
        distance_km / nullif((epoch_us(b.timestamp) - epoch_us(a.timestamp)) / 1e6 / 3600, 0) AS speed_kmh
    FROM placed a JOIN placed b ON a.user_id = b.user_id AND a.position + 1 = b.position
)
SELECT * FROM journeys WHERE distance_km > 50 AND (speed_kmh IS NULL OR speed_kmh > 900)
