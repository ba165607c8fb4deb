SELECT sensor_id AS sensor_id_mv, max(v) AS max_velocity, first(t ORDER BY v DESC, t) AS reached_at,
    count(*) AS n_readings
FROM series(readings)
WHERE sensor_id <> '' AND isfinite(v) AND v > 0
GROUP BY sensor_id
