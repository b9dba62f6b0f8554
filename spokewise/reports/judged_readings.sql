-- Every reading, and whether the step to it departs so far from the usual flow that a truck made it.
SELECT *,
    (sum(change) OVER alike - change) * minutes / nullif(sum(minutes) OVER alike - minutes, 0)
        AS usual_change,
    isodow(earlier.local) <= 5 AND hour(earlier.local) IN (7, 8, 9, 18, 19, 20) AS is_rush,
    is_step AND least(abs(change), abs(change - usual_change))
        >= greatest(6, (bikes + docks) * 0.3e0, minutes * if(is_rush, 0.8e0, 0.4e0))
        AS is_truck_move
FROM {readings}
WINDOW alike AS (PARTITION BY is_step, station_id, isodow(earlier.local) > 5, hour(earlier.local))
