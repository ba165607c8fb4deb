SELECT sensor_id, t AS ts, v AS velocity, mv * 0.5 AS threshold, label,
    CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
    CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute, CAST(isodow(t) AS INTEGER) AS weekday,
    period(t) AS period, finite(rainfall) AS rainfall, finite(temperature) AS temperature
FROM examples(readings, max_velocities)
