SELECT sensor_id, ts, CAST(hour(t) AS INTEGER) AS hour
FROM parsed(readings)
