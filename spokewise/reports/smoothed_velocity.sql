WITH readings AS {readings}
SELECT r.station_id, r.ingested_at_utc, r.bikes AS num_bikes_available,
    count(s.minutes) AS steps_used,
    sum(s.change) / sum(s.minutes) AS velocity_per_min,
    CASE WHEN sum(s.change) < 0 THEN least(r.bikes * sum(s.minutes) / -sum(s.change), 999) END
        AS est_minutes_to_empty
FROM readings AS r
LEFT JOIN (SELECT * FROM readings WHERE is_step) AS s ON s.station_id = r.station_id
    AND s.ingested_at_utc <= r.ingested_at_utc
    AND s.ingested_at_utc > r.ingested_at_utc - INTERVAL 60 MINUTES
GROUP BY r.station_id, r.ingested_at_utc, r.bikes
