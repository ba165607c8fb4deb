SELECT default_line(e) AS line
FROM examples(readings, max_velocities) AS e
