SELECT sensor_id, ts, CAST(year(t) AS INTEGER) AS year
FROM parsed(readings)
