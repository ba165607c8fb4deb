SELECT sensor_id, ts, CAST(minute(t) AS INTEGER) AS minute
FROM parsed(readings)
