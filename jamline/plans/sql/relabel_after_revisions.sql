WITH edits AS (
    SELECT sensor_id_mv, max_velocity FROM max_velocity_revisions
    WHERE sensor_id_mv IS NOT NULL AND (max_velocity IS NULL OR finite(max_velocity) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY sensor_id_mv ORDER BY revised_at DESC, revision_id DESC) = 1
),
unedited AS (
    SELECT sensor_id_mv, count(*) AS n, count(*) FILTER (jam) AS jams
    FROM examples(readings, max_velocities) GROUP BY sensor_id_mv
),
edited AS (
    SELECT sensor_id_mv, count(*) AS n, count(*) FILTER (jam) AS jams
    FROM examples(readings, edits) GROUP BY sensor_id_mv
)
SELECT sensor_id_mv AS sensor_id, finite(max_velocity) AS new_max_velocity,
    coalesce(unedited.n, 0) AS n_before, coalesce(unedited.jams, 0) AS jams_before,
    coalesce(edited.n, 0) AS n_after, coalesce(edited.jams, 0) AS jams_after
FROM edits
LEFT JOIN unedited USING (sensor_id_mv)
LEFT JOIN edited USING (sensor_id_mv)
