SELECT CAST(coalesce(y, 0) AS INTEGER) AS year, CAST(coalesce(m, 0) AS INTEGER) AS month,
    count(*) AS n_examples, count(*) FILTER (jam) AS n_jams, n_jams / n_examples AS jam_share,
    count(*) FILTER (v = 0) AS n_zero, count(DISTINCT sensor_id) AS n_sensors
FROM (SELECT *, year(t) AS y, month(t) AS m FROM examples(readings, max_velocities))
GROUP BY ROLLUP (y, m)
HAVING count(*) > 0
