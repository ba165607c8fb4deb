SELECT sensor_id, ts, default_line(e) AS compact,
    translate(
        label || '      1:' || hour(t) || '  2:' || isodow(t) || ' 3:' || period(t)
            || '   4:' || coalesce(rainfall, 'null') || ' 5:' || coalesce(temperature, 'null') || '    ',
        ',()', ' '
    ) AS padded
FROM examples(readings, max_velocities) AS e
