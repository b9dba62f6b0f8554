-- The alert mart without its fingerprint and its free-text description.
WITH zoned AS (
    SELECT * FROM {zoned_snapshots} QUALIFY ingested_at_utc = max(ingested_at_utc) OVER ()
)
SELECT
    alert_type[1] || lower(replace(alert_type[2:], '_', ' ')) AS alert_label,
    station_id, short_name, name, lat, lon, neighborhood_cluster, num_bikes_available,
    num_docks_available, total_operational_capacity, availability_pct, dock_pct,
    depletion_velocity_per_min, dock_fill_velocity_per_min, est_minutes_to_empty, velocity_status,
    station_role, time_period, hour_of_day, snapshot_date, ingested_at_utc, ingested_at_local,
    alert_type, alert_severity, dispatch_priority_score
FROM {alerts_of_zoned}
