WITH moments AS (
    SELECT sensor_id, t, min(v) AS v FROM series(readings) WHERE isfinite(v) GROUP BY sensor_id, t
),
marked AS (
    SELECT *, (v = lag(v) OVER in_order AND t <= lag(t) OVER in_order + INTERVAL 15 MINUTE) IS NOT TRUE AS starts
    FROM moments
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY t)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY t) AS run_no FROM marked
)
SELECT sensor_id, min(t) AS first_ts, max(t) AS last_ts, v AS velocity, count(*) AS n_times
FROM numbered
WHERE v <> 0
GROUP BY sensor_id, run_no, v
HAVING count(*) >= 6
