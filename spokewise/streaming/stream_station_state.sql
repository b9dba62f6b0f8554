SELECT station_id, ingested_at_utc, feed_last_updated_utc, num_bikes_available,
    num_docks_available, is_installed, is_renting,
    min(ingested_at_utc) OVER (PARTITION BY station_id) AS first_seen_utc,
    count(*) OVER (PARTITION BY station_id) AS rows_seen
FROM station_snapshots
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY ingested_at_utc DESC, feed_last_updated_utc DESC, num_bikes_available NULLS LAST,
        num_docks_available NULLS LAST, is_installed, is_renting
) = 1
