-- The operating stations of the latest poll with sound counts and a position, once each.
SELECT station_id, num_bikes_available AS bikes, num_docks_available AS docks, lat, lon,
    10 * bikes < bikes + docks AS is_short, 10 * docks < bikes + docks AS is_overflowing
FROM station_snapshots
WHERE ingested_at_utc = (SELECT max(ingested_at_utc) FROM station_snapshots)
    AND is_installed AND is_renting AND bikes >= 0 AND docks >= 0
    AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY bikes, docks, lat, lon) = 1
