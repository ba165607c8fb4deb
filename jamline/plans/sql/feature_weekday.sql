SELECT sensor_id, ts, CAST(isodow(t) AS INTEGER) AS weekday
FROM parsed(readings)
