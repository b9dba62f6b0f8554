SELECT strftime(timezone('UTC', ingested_at_utc), 'snapshot_%Y%m%dT%H%M%SZ') AS snapshot_name,
    count(*) AS total_stations,
    count(*) FILTER (NOT is_installed OR NOT is_renting) AS stations_offline,
    count(*) FILTER (is_critically_low_bikes) AS critical_bike_shortage,
    count(*) FILTER (is_critically_low_docks) AS critical_dock_shortage
FROM {load_validated_snapshots}
GROUP BY ALL
