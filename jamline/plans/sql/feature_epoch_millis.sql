WITH micros AS (
    SELECT sensor_id, ts, epoch_us(t) AS utc, epoch_us(timezone('Europe/Berlin', t)) AS zoned FROM parsed(readings)
)
SELECT sensor_id, ts,
    (utc - (utc % 1000 + 1000) % 1000) // 1000 AS utc_millis,
    (zoned - (zoned % 1000 + 1000) % 1000) // 1000 AS zone_millis
FROM micros
