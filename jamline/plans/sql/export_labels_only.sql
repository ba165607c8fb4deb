SELECT CAST(label AS VARCHAR) AS line
FROM examples(readings, max_velocities)
