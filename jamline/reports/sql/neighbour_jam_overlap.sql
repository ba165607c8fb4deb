WITH labelled AS examples(readings, max_velocities),
placed AS located(labelled),
sensors AS (
    SELECT sensor_id, radians(median(lat)) AS north, radians(median(lon)) AS east FROM placed GROUP BY sensor_id
),
slots AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, t) AS slot, bool_or(jam) AS jam FROM placed GROUP BY ALL
),
pairs AS (
    SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
        2 * 6371000 * asin(sqrt(least(1,
            sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
        ))) AS distance_m
    FROM sensors AS a JOIN sensors AS b ON a.sensor_id < b.sensor_id
    WHERE distance_m <= 500
)
SELECT sensor_a, sensor_b, distance_m, count(*) AS n_shared,
    count(*) FILTER (a.jam AND b.jam) AS n_both, count(*) FILTER (a.jam OR b.jam) AS n_either
FROM pairs
JOIN slots AS a ON a.sensor_id = sensor_a
JOIN slots AS b ON b.sensor_id = sensor_b AND b.slot = a.slot
GROUP BY sensor_a, sensor_b, distance_m
