WITH readings AS (SELECT *, floor(epoch(ingested_at_utc)) AS epoch_second FROM {readings})
SELECT r.station_id, r.ingested_at_utc, r.bikes AS num_bikes_available,
    m.ingested_at_utc AS matched_at_utc, m.bikes AS bikes_24h_ago, m.docks AS docks_24h_ago,
    r.bikes - m.bikes AS bikes_delta_24h
FROM readings AS r
LEFT JOIN readings AS m ON m.station_id = r.station_id
    AND m.epoch_second BETWEEN r.epoch_second - 87300 AND r.epoch_second - 85500
QUALIFY row_number() OVER (
    PARTITION BY r.station_id, r.ingested_at_utc ORDER BY m.ingested_at_utc DESC
) = 1
