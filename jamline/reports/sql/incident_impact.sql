WITH moving AS (
    SELECT sensor_id, t, v, hour(t) AS hour, isodow(t) > 5 AS weekend FROM series(readings) WHERE isfinite(v) AND v > 0
), usual AS (
    SELECT sensor_id, hour, weekend, avg(v) AS usual FROM moving m
    WHERE NOT EXISTS (FROM incident_log l WHERE l.sensor_id = m.sensor_id AND started_at <= t AND t < ended_at)
    GROUP BY ALL
), compared AS (
    SELECT * FROM moving LEFT JOIN usual USING (sensor_id, hour, weekend)
)
SELECT incident_id, l.sensor_id, kind, count(v) AS n_readings, avg(v) AS mean_velocity, min(v) AS lowest_velocity,
    count(usual) AS n_compared, sum(v) FILTER (usual IS NOT NULL) / sum(usual) AS speed_ratio
FROM incident_log l LEFT JOIN compared c ON l.sensor_id = c.sensor_id AND started_at <= t AND t < ended_at
GROUP BY ALL
