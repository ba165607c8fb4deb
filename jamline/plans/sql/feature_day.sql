SELECT sensor_id, ts, CAST(day(t) AS INTEGER) AS day
FROM parsed(readings)
