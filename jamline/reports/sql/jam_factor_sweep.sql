WITH factors AS (
    SELECT CAST(range AS INTEGER) AS factor_percent, range / 100 AS factor FROM range(5, 101, 5)
),
labelled AS examples(readings, max_velocities)
SELECT factor_percent,
    (SELECT count(*) FROM labelled) AS n_examples,
    (SELECT count(*) FROM labelled WHERE is_jam(v, mv, factor)) AS n_jams,
    (SELECT avg(CAST(is_jam(v, mv, factor) AS INTEGER)) FROM labelled) AS jam_share,
    (SELECT count(DISTINCT sensor_id) FROM labelled WHERE is_jam(v, mv, factor)) AS n_sensors
FROM factors
