WITH winners AS (
    SELECT * FROM parsed(reading_feed)
    WHERE sensor_id IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, t ORDER BY arrived_at DESC, arrival_id DESC) = 1
)
SELECT sensor_id, ts, registration, velocity, rainfall, temperature, latitude, longitude, completeness, arrival_id
FROM (
    SELECT * FROM parsed(readings) ANTI JOIN winners USING (sensor_id, t)
    UNION ALL BY NAME
    SELECT * FROM winners
)
