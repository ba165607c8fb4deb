SELECT sensor_id, ts, CAST(month(t) AS INTEGER) AS month
FROM parsed(readings)
