WITH spread AS (
    SELECT sensor_id, jam, time_bucket(INTERVAL 15 MINUTE, t) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM examples(reading_feed, max_velocities)
)
SELECT sensor_id, window_start,
    count(*) AS n_examples, count(*) FILTER (jam) AS n_jams, n_jams / n_examples AS jam_share
FROM spread
GROUP BY sensor_id, window_start
