WITH measured AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, t) AS slot_start, count(*) AS n_readings, avg(v) AS velocity
    FROM series(readings) WHERE isfinite(v) AND v > 0
    GROUP BY 1, 2
), gaps AS (
    SELECT *, date_diff('minute', slot_start, lead(slot_start) OVER w) AS minutes, lead(velocity) OVER w AS following
    FROM measured WINDOW w AS (PARTITION BY sensor_id ORDER BY slot_start)
)
SELECT * FROM measured
UNION ALL
SELECT sensor_id, slot_start + to_minutes(step), 0, velocity + (following - velocity) * step / minutes
FROM gaps JOIN (VALUES (5), (10)) AS steps(step) ON step < minutes AND minutes <= 15
