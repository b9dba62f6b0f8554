WITH cells AS (
    -- Every checked value of every model, as text.
    SELECT 'staged_snapshots' AS model, * FROM (
        SELECT station_id, time_period, COLUMNS(['ingested_at_utc', 'num_bikes_available'])::TEXT
        FROM {staged_snapshots}
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'station_velocity', * FROM (
        SELECT COLUMNS(['station_id', 'ingested_at_utc', 'velocity_status'])::TEXT
        FROM {station_velocity}
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'zoned_snapshots', * FROM (
        SELECT neighborhood_cluster, station_role FROM {zoned_snapshots}
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'rebalancing_alerts', * FROM (SELECT COLUMNS(*)::TEXT FROM {active_alerts})
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'zone_health', * FROM (SELECT COLUMNS(*)::TEXT FROM {zone_health})
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'ingestion_audit', name, value FROM (
        SELECT COLUMNS(*)::TEXT FROM {ingestion_audit}
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (audit_date, hour_is_healthy, audit_status))
    WHERE name != 'hour_is_healthy' OR is_in_progress = 'false'
    UNION ALL SELECT 'system_kpis', * FROM (SELECT COLUMNS(*)::TEXT FROM {system_kpis})
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'latest_station_state', * FROM (
        SELECT station_id, station_status FROM {latest_station_state}
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), counted AS MATERIALIZED (
    SELECT model, name, value, count(*) AS n FROM cells GROUP BY ALL
), declared (model, name, kinds, accepted) AS (
    -- N is not null, U unique, V accepted values and R accepted range.
    VALUES
        ('staged_snapshots', 'station_id', 'N', NULL),
        ('staged_snapshots', 'ingested_at_utc', 'N', NULL),
        ('staged_snapshots', 'num_bikes_available', 'N', NULL),
        ('staged_snapshots', 'time_period', 'V', ['morning_rush', 'evening_rush', 'off_peak']),
        ('station_velocity', 'station_id', 'N', NULL),
        ('station_velocity', 'ingested_at_utc', 'N', NULL),
        ('station_velocity', 'velocity_status', 'NV',
            ['unknown', 'critical_drain', 'moderate_drain', 'slow_drain', 'stable', 'refilling']),
        ('zoned_snapshots', 'neighborhood_cluster', 'N', NULL),
        ('zoned_snapshots', 'station_role', 'NV', ['source', 'sink', 'neutral']),
        ('rebalancing_alerts', 'alert_type', 'NV',
            ['BIKE_SHORTAGE', 'DOCK_OVERFLOW', 'CRITICAL_DRAIN', 'IMMINENT_EMPTY']),
        ('rebalancing_alerts', 'alert_severity', 'NV', ['critical', 'high', 'medium']),
        ('rebalancing_alerts', 'alert_label', 'NV',
            ['Bike shortage', 'Dock overflow', 'Critical drain', 'Imminent empty']),
        ('rebalancing_alerts', 'dispatch_priority_score', 'NR', NULL),
        ('zone_health', 'neighborhood_cluster', 'N', NULL),
        ('zone_health', 'cluster_flow_direction', 'V', [
            'strong_outflow', 'mild_outflow', 'balanced', 'mild_inflow', 'strong_inflow', 'unknown'
        ]),
        ('zone_health', 'cluster_health_score', 'R', NULL),
        ('zone_health', 'system_availability_pct', 'NR', NULL),
        ('zone_health', 'is_latest_snapshot', 'N', NULL),
        ('ingestion_audit', 'audit_date', 'N', NULL),
        ('ingestion_audit', 'hour_is_healthy', 'N', NULL),
        ('ingestion_audit', 'audit_status', 'NV',
            ['in_progress', 'gap', 'low_coverage', 'system_closed', 'healthy']),
        ('system_kpis', 'ingested_at_utc', 'NU', NULL),
        ('system_kpis', 'system_availability_pct', 'NR', NULL),
        ('system_kpis', 'empty_stations', 'N', NULL),
        ('system_kpis', 'full_stations', 'N', NULL),
        ('system_kpis', 'uptime_24h', 'R', NULL),
        ('system_kpis', 'is_latest_snapshot', 'N', NULL),
        ('latest_station_state', 'station_id', 'NU', NULL),
        ('latest_station_state', 'station_status', 'NV',
            ['Empty', 'Critical (<10% bikes)', 'Full (<10% docks)', 'Normal'])
)
SELECT model, name AS column_name,
    ['not_null', 'unique', 'accepted_values', 'accepted_range'][instr('NUVR', kind)] AS check_kind,
    coalesce(sum(n), 0)::BIGINT AS rows_checked,
    coalesce(sum(CASE kind
        WHEN 'N' THEN if(value IS NULL, n, 0)
        WHEN 'U' THEN if(value IS NOT NULL AND n > 1, 1, 0)
        WHEN 'V' THEN if(NOT list_contains(accepted, value), 1, 0)
        WHEN 'R' THEN if(TRY_CAST(value AS DOUBLE) NOT BETWEEN 0 AND 1, n, 0)
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT *, unnest(split(kinds, '')) AS kind FROM declared)
LEFT JOIN counted USING (model, name)
GROUP BY model, name, kind
