-- The readings that the predictors score, with what happened in the hour after each.
WITH readings AS {readings}
SELECT r.station_id, r.ingested_at_utc, r.bikes AS num_bikes_available,
    r.docks AS num_docks_available,
    arg_max(later.bikes, later.ingested_at_utc)
        FILTER (later.ingested_at_utc >= r.ingested_at_utc + INTERVAL 45 MINUTES) AS actual_bikes,
    bool_or(later.bikes = 0) AS emptied
FROM readings AS r
LEFT JOIN readings AS later ON later.station_id = r.station_id
    AND later.ingested_at_utc > r.ingested_at_utc
    AND later.ingested_at_utc <= r.ingested_at_utc + INTERVAL 60 MINUTES
WHERE r.ingested_at_utc > (SELECT max(ingested_at_utc) FROM station_snapshots) - INTERVAL 24 HOURS
GROUP BY ALL
