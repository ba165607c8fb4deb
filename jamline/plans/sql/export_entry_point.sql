WITH defaulted AS (
    SELECT request_id, finite(jam_factor) AS factor, features,
        CASE WHEN rtrim(features, ';') = '' THEN [] ELSE string_split(rtrim(features, ';'), ';') END AS names,
        window_start IS NOT NULL AND window_end IS NOT NULL AS bounded,
        CASE WHEN bounded THEN replace(window_start, 'T', ' ') ELSE '2009-01-01 00:00:00' END AS start_text,
        CASE WHEN bounded THEN replace(window_end, 'T', ' ') ELSE '2014-12-31 23:59:59' END AS end_text
    FROM export_requests
),
checked AS (
    SELECT request_id, factor, len(list_distinct(names)) AS n_names,
        wall_time(start_text) AS first_t, wall_time(end_text) AS last_t,
        CASE
            WHEN (factor > 0 AND factor <= 1) IS NOT TRUE THEN 'bad_factor'
            WHEN coalesce(features, '') = '' OR NOT list_has_all([
                'sensor_id', 'timestamp', 'year', 'month', 'day', 'hour', 'minute', 'weekday', 'period',
                'registration', 'velocity', 'rainfall', 'temperature', 'completeness', 'latitude', 'longitude'
            ], names) THEN 'bad_features'
            WHEN (in_archive_span(first_t) AND in_archive_span(last_t)) IS NOT TRUE THEN 'bad_window'
            ELSE 'ok'
        END AS status
    FROM defaulted
)
SELECT request_id, status,
    CASE WHEN status = 'ok' THEN CAST(n_names AS INTEGER) END AS n_features,
    CASE WHEN status = 'ok' THEN count(t) END AS n_lines,
    CASE WHEN status = 'ok' THEN count(*) FILTER (is_jam(v, mv, factor)) END AS n_jams
FROM checked
LEFT JOIN examples(readings, max_velocities) ON t BETWEEN first_t AND last_t
GROUP BY request_id, status, n_names
