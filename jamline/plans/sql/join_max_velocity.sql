SELECT *
FROM readings LEFT JOIN max_velocities ON sensor_id = sensor_id_mv
