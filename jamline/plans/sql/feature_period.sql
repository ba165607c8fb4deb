SELECT sensor_id, ts, CASE WHEN t IS NOT NULL THEN period(t) END AS period
FROM parsed(readings)
