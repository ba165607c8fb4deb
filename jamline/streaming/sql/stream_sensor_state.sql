WITH newest AS (
    SELECT sensor_id, arrival_id, t, v, count(*) OVER (PARTITION BY sensor_id) AS n_reports
    FROM series(reading_feed)
    WHERE isfinite(v)
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY t DESC, arrived_at DESC, arrival_id DESC) = 1
),
listed AS (
    SELECT sensor_id_mv AS sensor_id, max(finite(max_velocity)) AS mv FROM max_velocities GROUP BY ALL
)
SELECT sensor_id, arrival_id, t AS ts, v AS velocity, mv AS max_velocity,
    CASE WHEN mv IS NULL THEN NULL WHEN is_jam(v, mv, 0.5) THEN 0 ELSE 1 END AS label, n_reports
FROM newest LEFT JOIN listed USING (sensor_id)
