SELECT concat_ws(
    ' ', label, '1:' || copied(sensor_id), '2:' || epoch_us(t) // 1000, '3:' || year(t), '4:' || month(t),
    '5:' || day(t), '6:' || hour(t), '7:' || minute(t), '8:' || isodow(t), '9:' || period(t),
    '10:' || copied(registration), '11:' || copied(velocity), '12:' || copied(rainfall),
    '13:' || copied(temperature), '14:' || copied(completeness), '15:' || copied(latitude),
    '16:' || copied(longitude)
) AS line
FROM examples(readings, max_velocities)
