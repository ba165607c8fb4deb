WITH conditions AS (
    SELECT period(t) AS period,
        CASE WHEN finite(rainfall) > 0 THEN 'wet' WHEN finite(rainfall) <= 0 THEN 'dry' ELSE 'unknown' END AS rain,
        CASE WHEN finite(temperature) < 0 THEN 'yes' WHEN finite(temperature) >= 0 THEN 'no' ELSE 'unknown' END
            AS frost,
        count(*) AS n_examples, count(*) FILTER (jam) AS n_jams, n_jams / n_examples AS jam_share
    FROM examples(readings, max_velocities)
    GROUP BY period, rain, frost
)
SELECT *, jam_share / nullif(sum(n_jams) OVER same_period / sum(n_examples) OVER same_period, 0) AS lift
FROM conditions
WINDOW same_period AS (PARTITION BY period)
