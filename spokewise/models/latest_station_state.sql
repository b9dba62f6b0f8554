WITH states (alert_rank, station_status, estado_estacion) AS (
    VALUES
        (1, 'Empty', '🔴 Vacía'),
        (2, 'Critical (<10% bikes)', '🟠 Crítica'),
        (3, 'Full (<10% docks)', '🟡 Sin espacio'),
        (4, 'Normal', '🟢 Normal')
), latest AS (
    SELECT * FROM {zoned_snapshots} QUALIFY ingested_at_utc = max(ingested_at_utc) OVER ()
)
SELECT latest.*, lat || ',' || lon AS lat_lon,
    estado_estacion, alert_rank::BIGINT AS alert_rank, station_status
FROM latest
JOIN states ON alert_rank = CASE
    WHEN availability_pct = 0 THEN 1
    WHEN availability_pct < 0.1 THEN 2
    WHEN dock_pct < 0.1 THEN 3
    ELSE 4
END
