WITH names AS (
    SELECT unnest(range(16)) AS position, unnest([
        'sensor_id', 'timestamp', 'year', 'month', 'day', 'hour', 'minute', 'weekday', 'period',
        'registration', 'velocity', 'rainfall', 'temperature', 'completeness', 'latitude', 'longitude'
    ]) AS feature
),
observed AS (
    SELECT label, unnest(range(16)) AS position, unnest([
        finite(sensor_id), epoch_us(t) // 1000, year(t), month(t), day(t), hour(t), minute(t), isodow(t), period(t),
        finite(registration), finite(velocity), finite(rainfall), finite(temperature), finite(completeness),
        finite(latitude), finite(longitude)
    ]) AS x
    FROM examples(readings, max_velocities)
),
scaled AS (
    SELECT label, position, x / greatest(max(abs(x)) OVER (PARTITION BY position), 1) AS x
    FROM observed WHERE x IS NOT NULL
)
SELECT feature, count(x) AS n_examples,
    CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS correlation
FROM names LEFT JOIN scaled USING (position)
GROUP BY feature
