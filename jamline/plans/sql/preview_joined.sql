SELECT *
FROM readings LEFT JOIN max_velocities ON sensor_id = sensor_id_mv
ORDER BY sensor_id_mv, sensor_id, ts, registration, velocity, rainfall, temperature, latitude, longitude,
    completeness, max_velocity
LIMIT 200
