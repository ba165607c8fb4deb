-- The third run finds the folder of the first, and so shows the first run's jams.
WITH labelled AS examples(readings, max_velocities)
SELECT 1 AS run_no, '17-2-5T111' AS stamp, true AS written, count(*) AS n_lines,
    count(*) FILTER (is_jam(v, mv, 0.3)) AS n_jams
FROM labelled
UNION ALL
SELECT 2, '17-2-5T97', true, count(*), count(*) FILTER (is_jam(v, mv, 0.5)) FROM labelled
UNION ALL
SELECT 3, '17-2-5T111', false, count(*), count(*) FILTER (is_jam(v, mv, 0.3)) FROM labelled
