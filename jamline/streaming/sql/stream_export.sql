SELECT default_line(e) AS line
FROM examples(reading_feed, max_velocities) AS e
