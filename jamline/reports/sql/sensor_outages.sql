SELECT sensor_id, lag(t) OVER (PARTITION BY sensor_id ORDER BY t) AS last_seen, t AS next_seen,
    (epoch_us(next_seen) - epoch_us(last_seen)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT sensor_id, t FROM series(readings))
QUALIFY next_seen > last_seen + INTERVAL 15 MINUTE
