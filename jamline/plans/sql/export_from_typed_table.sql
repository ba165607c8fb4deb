WITH uploaded AS (SELECT * FROM csv_readings(reading_lines))
SELECT label, epoch_ms(date_trunc('millisecond', t)) AS epoch_millis, CAST(isodow(t) AS INT) AS weekday, v AS velocity,
    finite(rainfall) AS rainfall, finite(temperature) AS temperature
FROM examples(uploaded, max_velocities)
WHERE isfinite(v) AND t BETWEEN TIMESTAMP '2010-07-01 00:00:00' AND TIMESTAMP '2013-06-30 23:59:59'
