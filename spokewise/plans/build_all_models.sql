WITH days AS (
    SELECT model, timezone('UTC', ingested_at_utc)::DATE AS day
    FROM (
        SELECT 'staged_snapshots' AS model, ingested_at_utc FROM {staged_snapshots}
        UNION ALL SELECT 'station_velocity', ingested_at_utc FROM {station_velocity}
        UNION ALL SELECT 'zoned_snapshots', ingested_at_utc FROM {zoned_snapshots}
        UNION ALL SELECT 'rebalancing_alerts', ingested_at_utc FROM {active_alerts}
        UNION ALL SELECT 'zone_health', ingested_at_utc FROM {zone_health}
        UNION ALL SELECT 'latest_station_state', ingested_at_utc FROM {latest_station_state}
        UNION ALL SELECT 'system_kpis', ingested_at_utc FROM {system_kpis}
    )
    UNION ALL SELECT 'ingestion_audit', audit_date FROM {ingestion_audit}
)
SELECT model, if(model = 'staged_snapshots', 'view', 'table') AS stored_as,
    count(day) AS row_count, count(DISTINCT day) AS day_count
FROM unnest([
    'staged_snapshots', 'station_velocity', 'zoned_snapshots', 'rebalancing_alerts',
    'zone_health', 'latest_station_state', 'ingestion_audit', 'system_kpis'
]) AS models (model)
LEFT JOIN days USING (model)
GROUP BY model
