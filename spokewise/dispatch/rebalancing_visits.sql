WITH readings AS MATERIALIZED {judged_readings}
SELECT station_id, ingested_at_utc,
    hour(earlier.local) < 5 AND hour(local) < 6 AND earlier.local::DATE = local::DATE
        AND minutes > 30 AS is_overnight,
    if(change > 0, 'drop_off', 'pickup') AS action,
    abs(change) AS bikes_moved, bikes AS num_bikes_available,
    10 * if(change > 0, earlier.bikes, earlier.docks) < earlier.bikes + earlier.docks AS was_needed,
    (
        SELECT min(epoch_us(later.ingested_at_utc) - epoch_us(visit.ingested_at_utc)) // 60000000
        FROM readings AS later
        WHERE later.station_id = visit.station_id
            AND later.ingested_at_utc
                BETWEEN visit.ingested_at_utc AND visit.ingested_at_utc + INTERVAL 2 HOURS
            AND 10 * least(later.bikes, later.docks) < later.bikes + later.docks
    ) AS minutes_until_critical
FROM readings AS visit
WHERE is_truck_move OR is_overnight AND abs(change) >= 6
