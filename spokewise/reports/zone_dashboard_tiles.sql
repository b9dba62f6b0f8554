SELECT neighborhood_cluster, z.ingested_at_utc, cluster_availability_pct, system_availability_pct,
    cluster_health_score, cluster_flow_direction, recommended_truck_dispatches,
    if(cluster_health_score < 0.3, 'red', if(cluster_health_score < 0.6, 'amber', 'green'))
        AS light,
    count(*) FILTER (alert_type = 'BIKE_SHORTAGE') AS bike_shortage_alerts,
    count(*) FILTER (alert_type = 'DOCK_OVERFLOW') AS dock_overflow_alerts,
    count(*) FILTER (alert_type = 'CRITICAL_DRAIN') AS critical_drain_alerts,
    count(*) FILTER (alert_type = 'IMMINENT_EMPTY') AS imminent_empty_alerts,
    count(DISTINCT station_id) AS alerted_stations
FROM {zone_health} AS z LEFT JOIN {active_alerts} AS a USING (neighborhood_cluster)
WHERE is_latest_snapshot
GROUP BY ALL
