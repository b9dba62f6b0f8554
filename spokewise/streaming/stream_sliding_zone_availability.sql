SELECT neighborhood_cluster, period_start_utc, count(*) AS snapshot_rows,
    count(*) FILTER (is_critically_low_bikes) AS low_bike_rows,
    sum(num_bikes_available) / nullif(sum(total_operational_capacity), 0) AS availability
FROM (
    SELECT *, to_timestamp(900 * (floor(epoch(ingested_at_utc) / 900) - unnest([0, 1, 2, 3])))
        AS period_start_utc
    FROM (SELECT *, {zone_of_position} AS neighborhood_cluster FROM station_snapshots)
)
WHERE is_installed AND is_renting
    AND num_bikes_available IS NOT NULL AND total_operational_capacity IS NOT NULL
GROUP BY ALL
