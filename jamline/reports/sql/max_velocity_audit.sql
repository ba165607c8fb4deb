WITH listed AS (
    SELECT sensor_id_mv AS sensor_id, count(*) AS n_entries,
        count(DISTINCT x) FILTER (x > 0) AS n_values, max(x) FILTER (x > 0) AS listed_max
    FROM (SELECT sensor_id_mv, finite(max_velocity) AS x FROM max_velocities)
    GROUP BY sensor_id_mv
),
reporting AS (
    SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (finite(velocity) > listed_max) AS n_faster
    FROM readings LEFT JOIN listed USING (sensor_id)
    GROUP BY sensor_id
)
SELECT sensor_id,
    CASE
        WHEN n_readings IS NULL THEN 'unused'
        WHEN n_entries IS NULL THEN 'missing'
        WHEN n_values = 0 THEN 'unusable'
        WHEN n_values > 1 THEN 'conflicting'
        WHEN n_entries > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status,
    coalesce(n_readings, 0) AS n_readings, coalesce(n_entries, 0) AS n_entries, listed_max,
    CASE WHEN listed_max IS NOT NULL THEN coalesce(n_faster, 0) END AS n_faster
FROM reporting FULL JOIN listed USING (sensor_id)
WHERE sensor_id IS NOT NULL
