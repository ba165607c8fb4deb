SELECT label, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) AS INTEGER) AS weekday, period(t) AS period,
    finite(velocity) AS velocity
FROM examples(readings, max_velocities)
