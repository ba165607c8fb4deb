WITH loaded AS (
    SELECT label, unnest([1, 2, 3, 4, 5]) AS feature_index,
        unnest([hour(t), isodow(t), period(t), coalesce(finite(rainfall), 0), coalesce(finite(temperature), 0)]) AS x
    FROM examples(readings, max_velocities)
)
SELECT label, feature_index, count(*) AS n_examples, count(*) FILTER (x <> 0) AS n_nonzero,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM loaded
GROUP BY label, feature_index
