WITH model AS (
    SELECT sensor_id AS known_id, isodow(t) AS weekday, hour(t) AS hour, count(*) AS n, count(*) FILTER (jam) AS jams
    FROM examples(readings, max_velocities)
    GROUP BY ALL
)
SELECT arrival_id, sensor_id, coalesce(n, 0) AS n_support,
    (coalesce(jams, 0) + (SELECT coalesce(sum(jams) / sum(n), 0.5) FROM model)) / (n_support + 1) AS jam_probability
FROM parsed(reading_feed)
LEFT JOIN model ON sensor_id = known_id AND isodow(t) = weekday AND hour(t) = hour
WHERE t IS NOT NULL
