WITH uploaded AS csv_readings(reading_lines)
SELECT * EXCLUDE (file_id, line_no, t, v),
    CASE
        WHEN t IS NULL THEN 'bad_ts'
        WHEN NOT in_archive_span(t) THEN 'out_of_span'
        WHEN (regexp_full_match(sensor_id, ' *[+-]?[0-9]+ *') AND number(sensor_id) BETWEEN 182 AND 1222) IS NOT TRUE
            THEN 'bad_sensor'
        WHEN v IS NULL THEN 'bad_velocity'
        ELSE 'accepted'
    END AS verdict
FROM parsed(uploaded)
