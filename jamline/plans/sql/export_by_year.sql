SELECT CAST(year(t) AS INTEGER) AS year, 1 AS run_no, default_line(e) AS line
FROM examples(readings, max_velocities) AS e
