WITH uploaded AS csv_readings(reading_lines)
SELECT sensor_id, t AS ts, finite(registration) AS registration, finite(velocity) AS velocity,
    finite(rainfall) AS rainfall, finite(temperature) AS temperature, finite(latitude) AS latitude,
    finite(longitude) AS longitude, finite(completeness) AS completeness
FROM parsed(uploaded)
WHERE sensor_id IS NOT NULL AND t IS NOT NULL
