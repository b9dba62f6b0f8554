SELECT ingested_at_utc,
    rank() OVER (PARTITION BY ingested_at_utc ORDER BY availability_pct NULLS LAST)
        AS availability_rank,
    station_id, short_name, num_bikes_available, num_docks_available, availability_pct, dock_pct,
    is_critically_low_bikes, is_critically_low_docks
FROM {snapshots_without_nan}
