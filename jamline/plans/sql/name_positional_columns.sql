SELECT *
FROM csv_readings(reading_lines)
