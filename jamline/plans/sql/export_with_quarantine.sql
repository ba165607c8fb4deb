WITH judged AS (
    SELECT * EXCLUDE (t, v),
        CASE
            WHEN t IS NULL THEN 'bad_ts'
            WHEN NOT in_archive_span(t) THEN NULL
            WHEN v IS NULL THEN 'bad_velocity'
            WHEN NOT EXISTS (FROM max_velocities WHERE sensor_id_mv = sensor_id) THEN 'no_maximum'
            WHEN NOT EXISTS (FROM max_velocities WHERE sensor_id_mv = sensor_id AND number(max_velocity) IS NOT NULL)
                THEN 'bad_maximum'
        END AS reason
    FROM parsed(readings)
)
SELECT * FROM judged WHERE reason IS NOT NULL
