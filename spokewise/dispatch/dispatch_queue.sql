SELECT rank() OVER (ORDER BY est_minutes_to_empty NULLS LAST) AS queue_rank,
    station_id, name, lat, lon, neighborhood_cluster, ingested_at_utc, alert_type, alert_severity,
    est_minutes_to_empty, dispatch_priority_score
FROM {active_alerts}
WHERE alert_severity != 'medium' AND ingested_at_utc
    >= (SELECT max(ingested_at_utc) FROM station_snapshots) - INTERVAL 30 MINUTES
