SELECT copied(sensor_id) AS sensor_id, copied(registration) AS registration, copied(velocity) AS velocity,
    copied(rainfall) AS rainfall, copied(temperature) AS temperature, copied(completeness) AS completeness,
    copied(latitude) AS latitude, copied(longitude) AS longitude
FROM readings
