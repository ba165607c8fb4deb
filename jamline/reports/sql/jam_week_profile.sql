SELECT sensor_id, CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
    count(*) AS n_examples, count(*) FILTER (jam) AS n_jams, n_jams / n_examples AS jam_share,
    median(v) FILTER (isfinite(v) AND v > 0) AS median_velocity
FROM examples(readings, max_velocities)
GROUP BY sensor_id, weekday, hour
