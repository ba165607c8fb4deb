SELECT translate(
    label || ' 1:' || sensor_id || '     2:' || hour(t) || '    3:' || coalesce(registration, 'null')
        || '  4:' || coalesce(rainfall, 'null') || '  5:' || coalesce(completeness, 'null') || '   ',
    ',()', ' '
) AS line
FROM examples(readings, max_velocities)
