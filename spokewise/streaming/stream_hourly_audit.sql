SELECT to_timestamp(floor(epoch(ingested_at_utc) / 3600) * 3600) AS hour_start_utc,
    count(*) AS snapshot_rows,
    count(*) FILTER (station_last_reported_utc + INTERVAL 16 MINUTES <= ingested_at_utc)
        AS stale_rows,
    count(DISTINCT ingested_at_utc) AS actual_polls,
    count(DISTINCT station_id) AS stations_observed,
    count(DISTINCT station_id) FILTER (is_renting) AS stations_renting,
    hour_start_utc = max(hour_start_utc) OVER () AS is_in_progress,
    actual_polls < 2 AND NOT is_in_progress AS gap_detected
FROM station_snapshots
GROUP BY hour_start_utc
