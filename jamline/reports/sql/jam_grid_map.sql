WITH labelled AS examples(readings, max_velocities)
SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell,
    period(t) AS period, count(*) AS n_examples, count(*) FILTER (jam) AS n_jams, n_jams / n_examples AS jam_share,
    count(DISTINCT sensor_id) AS n_sensors
FROM located(labelled)
GROUP BY lat_cell, lon_cell, period
