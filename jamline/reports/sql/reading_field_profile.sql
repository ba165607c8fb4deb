WITH fields AS (
    SELECT field, text, finite(text) AS x, greatest(max(abs(x)) OVER (PARTITION BY field), 1) AS unit
    FROM readings UNPIVOT INCLUDE NULLS (
        text FOR field IN (sensor_id, registration, velocity, rainfall, temperature, latitude, longitude, completeness)
    )
),
names AS (
    SELECT unnest([
        'sensor_id', 'registration', 'velocity', 'rainfall', 'temperature', 'latitude', 'longitude', 'completeness'
    ]) AS name
)
SELECT name AS field, count(field) FILTER (text IS NULL) AS n_null, count(*) FILTER (text = '') AS n_empty,
    count(x) AS n_finite, count(*) FILTER (text <> '' AND x IS NULL) AS n_other,
    min(x) AS min_value, max(x) AS max_value,
    avg(x / unit) * max(unit) AS mean_value, stddev_pop(x / unit) * max(unit) AS stddev_value,
    CAST(max(length(text)) AS INTEGER) AS max_length
FROM names LEFT JOIN fields ON name = field
GROUP BY name
