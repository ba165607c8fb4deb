WITH sensor_years AS (
    SELECT CAST(year(t) AS INTEGER) AS year, sensor_id,
        count(DISTINCT time_bucket(INTERVAL 5 MINUTE, t)) FILTER (jam) AS jammed_slots,
        count(DISTINCT time_bucket(INTERVAL 5 MINUTE, t)) AS observed_slots
    FROM examples(readings, max_velocities)
    GROUP BY year, sensor_id
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY jammed_slots DESC, sensor_id) AS INTEGER) AS place,
    sensor_id, jammed_slots, observed_slots
FROM sensor_years
WHERE jammed_slots > 0
QUALIFY place <= 10
