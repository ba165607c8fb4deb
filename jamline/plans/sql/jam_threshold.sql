SELECT sensor_id, ts, max_velocity, number(max_velocity) * 0.5 AS threshold
FROM readings LEFT JOIN max_velocities ON sensor_id = sensor_id_mv
