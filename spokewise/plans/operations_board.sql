SELECT 'queue' AS panel, station_id AS subject, alert_type AS status, queue_rank::DOUBLE AS figure
FROM {dispatch_queue}
UNION ALL
SELECT 'zones', neighborhood_cluster, light, cluster_health_score FROM {zone_dashboard_tiles}
UNION ALL
SELECT 'monitor', printf('%02d', audit_hour), audit_status, coverage_pct FROM {unhealthy_hours_today}
UNION ALL
SELECT 'map', station_id, station_status, availability_pct FROM {latest_station_state}
UNION ALL
SELECT 'kpis', kpi, NULL, value
FROM (SELECT * FROM {system_kpis} WHERE is_latest_snapshot)
UNPIVOT INCLUDE NULLS (
    value FOR kpi
    IN (system_availability_pct, empty_stations, full_stations, stations_to_rebalance, uptime_24h)
)
