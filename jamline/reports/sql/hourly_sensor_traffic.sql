WITH measured AS (
    SELECT sensor_id, t, finite(registration) AS n, finite(velocity) AS v, finite(completeness) AS c
    FROM series(readings)
)
SELECT sensor_id, date_trunc('hour', t) AS hour_start, count(*) AS n_readings,
    CAST(count(DISTINCT minute(t) // 5) AS INTEGER) AS n_slots,
    coalesce(sum(n) FILTER (n > 0), 0) AS vehicles,
    sum(n * v) FILTER (n > 0 AND v > 0) / sum(n) FILTER (n > 0 AND v > 0) AS mean_velocity,
    avg(c) AS mean_completeness
FROM measured
GROUP BY sensor_id, hour_start
