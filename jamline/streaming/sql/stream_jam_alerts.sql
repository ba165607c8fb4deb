WITH moments AS (
    SELECT sensor_id, t, min(v) AS v FROM examples(reading_feed, max_velocities) WHERE jam GROUP BY sensor_id, t
),
marked AS (
    SELECT *, t > lag(t) OVER (PARTITION BY sensor_id ORDER BY t) + INTERVAL 15 MINUTE AS starts FROM moments
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY t) AS spell FROM marked
)
SELECT sensor_id, min(t) AS first_ts, max(t) AS last_ts, count(*) AS n_times, min(v) AS lowest_velocity
FROM numbered
GROUP BY sensor_id, spell
HAVING max(t) >= min(t) + INTERVAL 30 MINUTE
