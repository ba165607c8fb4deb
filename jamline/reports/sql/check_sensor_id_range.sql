SELECT sensor_id,
    coalesce(regexp_full_match(sensor_id, ' *[+-]?[0-9]+ *') AND number(sensor_id) BETWEEN 182 AND 1222, false)
        AS in_range,
    count(*) AS n_readings
FROM readings
GROUP BY sensor_id
