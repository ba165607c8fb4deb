SELECT sensor_id, ts, velocity, max_velocity, label
FROM examples(readings, max_velocities)
