SELECT * EXCLUDE (file_id, line_no)
FROM csv_readings(reading_lines)
