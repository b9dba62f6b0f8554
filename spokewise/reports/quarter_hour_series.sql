SELECT station_id, slot_utc, ingested_at_utc,
    bikes AS num_bikes_available, docks AS num_docks_available,
    (epoch_us(slot_utc) - epoch_us(ingested_at_utc)) // 1000000 AS age_seconds
FROM (
    SELECT *,
        to_timestamp(900 * (floor(epoch(ingested_at_utc) / 900) + unnest([0, 1, 2]))) AS slot_utc
    FROM {readings}
)
WHERE slot_utc BETWEEN ingested_at_utc AND ingested_at_utc + INTERVAL 30 MINUTES
    AND slot_utc <= (SELECT max(ingested_at_utc) FROM station_snapshots)
QUALIFY row_number() OVER (PARTITION BY station_id, slot_utc ORDER BY ingested_at_utc DESC) = 1
