WITH replayed AS (
    SELECT * FROM {load_validated_snapshots}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ingested_at_utc
        ORDER BY feed_last_updated_utc DESC, short_name, name, lat, lon, capacity,
            num_bikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
            is_installed, is_renting, is_returning, station_last_reported_utc
    ) = 1
), history AS {snapshots_without_nan}
SELECT *, 'kept' AS merge_action
FROM history ANTI JOIN replayed USING (station_id, ingested_at_utc)
UNION ALL
SELECT *, 'updated' FROM replayed SEMI JOIN history USING (station_id, ingested_at_utc)
UNION ALL
SELECT *, 'inserted' FROM replayed ANTI JOIN history USING (station_id, ingested_at_utc)
