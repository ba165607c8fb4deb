SELECT label, '1:' || hour(t) AS hour, '2:' || isodow(t) AS weekday, '3:' || period(t) AS period,
    '4:' || copied(rainfall) AS rainfall, '5:' || copied(temperature) AS temperature
FROM examples(readings, max_velocities)
