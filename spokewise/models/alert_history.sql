WITH zoned AS {zoned_history}
SELECT station_id, ingested_at_utc, neighborhood_cluster, num_bikes_available, num_docks_available,
    depletion_velocity_per_min, est_minutes_to_empty, alert_type, alert_severity,
    dispatch_priority_score
FROM {alerts_of_zoned}
