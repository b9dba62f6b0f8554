WITH combined AS (
    SELECT * FROM station_snapshots UNION ALL SELECT * FROM {load_validated_snapshots}
)
SELECT * FROM (
    WITH station_snapshots AS (SELECT * FROM combined)
    SELECT * FROM {stream_active_alerts}
)
