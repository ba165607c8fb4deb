WITH latest AS (
    SELECT * EXCLUDE (t, v) FROM parsed(reading_feed)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, t ORDER BY arrived_at DESC, arrival_id DESC) = 1
),
months AS (
    SELECT strftime(t, '%Y-%m') AS year_month, count(*) AS n_lines, count(*) FILTER (jam) AS n_jams
    FROM examples(latest, max_velocities)
    GROUP BY year_month
)
SELECT *, EXISTS (
    FROM parsed(reading_feed) WHERE arrived_at >= TIMESTAMP '2014-01-01' AND strftime(t, '%Y-%m') = year_month
) AS refreshed
FROM months
