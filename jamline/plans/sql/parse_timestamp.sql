SELECT sensor_id, ts, t AS measured_at
FROM parsed(readings)
