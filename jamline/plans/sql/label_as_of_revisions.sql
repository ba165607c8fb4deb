WITH edits AS (
    SELECT sensor_id_mv, revised_at, revision_id, finite(max_velocity) AS revised FROM max_velocity_revisions
    WHERE max_velocity IS NULL OR finite(max_velocity) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id_mv, revised_at ORDER BY revision_id DESC) = 1
),
listed AS (
    SELECT sensor_id_mv AS sensor_id, max(finite(max_velocity)) AS unrevised FROM max_velocities GROUP BY ALL
),
in_force AS (
    SELECT sensor_id, ts, velocity, v, revision_id, CASE WHEN revision_id IS NULL THEN unrevised ELSE revised END AS mv
    FROM series(readings)
    LEFT JOIN listed USING (sensor_id)
    ASOF LEFT JOIN edits ON sensor_id = sensor_id_mv AND t >= revised_at
)
SELECT sensor_id, ts, velocity, mv AS max_velocity, revision_id,
    CASE WHEN is_jam(v, mv, 0.5) THEN 0 ELSE 1 END AS label
FROM in_force
WHERE v IS NOT NULL AND mv IS NOT NULL
