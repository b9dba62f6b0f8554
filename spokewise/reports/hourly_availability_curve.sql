SELECT hour_of_day, count(*) AS snapshot_rows, count(DISTINCT ingested_at_utc) AS polls,
    sum(num_bikes_available) / nullif(sum(total_operational_capacity), 0) AS availability,
    avg(is_critically_low_bikes::INT) AS low_bike_share,
    avg(is_critically_low_docks::INT) AS low_dock_share
FROM {staged_history}
WHERE num_bikes_available IS NOT NULL AND total_operational_capacity IS NOT NULL
GROUP BY ALL
