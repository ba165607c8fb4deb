SELECT sensor_id, ts, t AS parsed_ts, coalesce(in_archive_span(t), false) AS in_span
FROM parsed(readings)
