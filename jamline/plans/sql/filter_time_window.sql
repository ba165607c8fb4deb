SELECT * EXCLUDE (t, v)
FROM parsed(readings)
WHERE in_archive_span(t)
