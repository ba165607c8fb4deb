WITH uploaded AS csv_readings(reading_lines),
listed AS csv_top_speeds(max_velocity_lines)
SELECT concat_ws(
    ' ', label, '1:' || hour(t), '2:' || isodow(t), '3:' || period(t), '4:' || copied(velocity)
) AS line
FROM examples(uploaded, listed)
