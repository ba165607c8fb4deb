SELECT CAST(t AS DATE) AS reading_date, count(*) AS n_reports,
    count(*) - count(DISTINCT (sensor_id, t)) AS n_repeats,
    count(*) FILTER (arrived_at > t + INTERVAL 1 HOUR) AS n_late, count(*) FILTER (arrived_at < t) AS n_early,
    max(arrived_at) AS complete_at
FROM series(reading_feed)
GROUP BY reading_date
