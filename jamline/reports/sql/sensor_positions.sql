WITH timed AS series(readings)
SELECT sensor_id, lat AS latitude, lon AS longitude, count(*) AS n_readings, min(t) AS first_ts, max(t) AS last_ts,
    row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, lat, lon) = 1 AS is_main
FROM located(timed)
GROUP BY sensor_id, lat, lon
