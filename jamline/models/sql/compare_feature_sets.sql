WITH keyed AS (
    SELECT CAST(year(t) AS INTEGER) AS year, CAST(jam AS INTEGER) AS outcome,
        unnest(['month', 'hour', 'hour;weekday', 'sensor_id', 'sensor_id;hour;weekday']) AS features,
        unnest([
            '' || month(t), '' || hour(t), hour(t) || ';' || isodow(t), sensor_id,
            hour(t) || ';' || isodow(t) || ';' || sensor_id
        ]) AS key
    FROM examples(readings, max_velocities)
),
counted AS (
    SELECT *,
        count(*) OVER all_years - count(*) OVER own_year AS n,
        sum(outcome) OVER all_years - sum(outcome) OVER own_year AS jams
    FROM keyed
    WINDOW all_years AS (PARTITION BY features, key), own_year AS (PARTITION BY features, key, year)
)
SELECT features, year AS test_year, count(*) AS n_test, avg(((jams + 1) / (n + 2) - outcome) ** 2) AS brier
FROM counted
GROUP BY features, year
