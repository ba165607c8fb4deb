SELECT sensor_id, t AS ts, count(*) AS n_readings,
    count(DISTINCT [registration, velocity, rainfall, temperature, latitude, longitude, completeness]) AS n_versions,
    min(finite(velocity)) AS lowest_velocity, max(finite(velocity)) AS highest_velocity
FROM parsed(readings)
WHERE sensor_id IS NOT NULL AND t IS NOT NULL
GROUP BY sensor_id, t
HAVING count(*) >= 2
