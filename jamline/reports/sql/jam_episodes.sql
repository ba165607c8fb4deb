WITH moments AS (
    SELECT sensor_id, t, bool_or(jam) AS jam, min(v) FILTER (jam) AS v
    FROM examples(readings, max_velocities)
    GROUP BY sensor_id, t
),
marked AS (
    SELECT *, (lag(jam) OVER in_order AND t <= lag(t) OVER in_order + INTERVAL 15 MINUTE) IS NOT TRUE AS starts,
        CASE WHEN NOT lead(jam) OVER in_order AND lead(t) OVER in_order <= t + INTERVAL 15 MINUTE
            THEN lead(t) OVER in_order END AS cleared_at
    FROM moments
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY t)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY t) AS episode FROM marked WHERE jam
)
SELECT sensor_id, min(t) AS first_ts, max(t) AS last_ts, count(*) AS n_times, min(v) AS lowest_velocity,
    max(cleared_at) AS cleared_at
FROM numbered
GROUP BY sensor_id, episode
