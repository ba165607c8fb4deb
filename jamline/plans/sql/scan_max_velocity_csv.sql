SELECT *
FROM csv_top_speeds(max_velocity_lines)
