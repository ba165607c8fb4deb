SELECT *
FROM (SELECT DISTINCT sensor_id, max_velocity FROM readings LEFT JOIN max_velocities ON sensor_id = sensor_id_mv)
ORDER BY length(sensor_id) NULLS FIRST, sensor_id NULLS FIRST, max_velocity NULLS FIRST
LIMIT 200
