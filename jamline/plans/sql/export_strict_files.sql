WITH uploaded AS csv_readings(reading_lines),
offences AS (
    SELECT file_id, count(*) AS n_rows,
        count(*) FILTER (t IS NULL OR in_archive_span(t) AND (
            v IS NULL
            OR NOT EXISTS (FROM max_velocities WHERE sensor_id_mv = sensor_id)
            OR EXISTS (FROM max_velocities WHERE sensor_id_mv = sensor_id AND number(max_velocity) IS NULL)
        )) AS n_offending
    FROM parsed(uploaded)
    GROUP BY file_id
),
written AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (jam) AS n_jams
    FROM examples(uploaded, max_velocities) JOIN offences USING (file_id)
    WHERE n_offending = 0
    GROUP BY file_id
)
SELECT file_id, CASE WHEN n_offending > 0 THEN 'failed' ELSE 'written' END AS status,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_offending, 0) AS n_offending,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_jams, 0) AS n_jams
FROM (SELECT DISTINCT file_id FROM reading_lines)
LEFT JOIN offences USING (file_id)
LEFT JOIN written USING (file_id)
