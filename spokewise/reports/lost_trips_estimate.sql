WITH steps AS (
    SELECT station_id, minutes, earlier.bikes = 0 AS was_empty, earlier.docks = 0 AS was_full,
        is_truck_move,
        if(was_empty OR is_truck_move, 0, greatest(-change, 0)) AS rentals,
        if(was_full OR is_truck_move, 0, greatest(change, 0)) AS returned,
        isodow(earlier.local) > 5 AS is_weekend, hour(earlier.local) AS hour
    FROM {judged_readings}
    WHERE is_step
), valued AS (
    SELECT *,
        sum(rentals) OVER alike / sum(minutes) FILTER (NOT was_empty AND NOT is_truck_move)
            OVER alike AS rental_pace,
        sum(returned) OVER alike / sum(minutes) FILTER (NOT was_full AND NOT is_truck_move)
            OVER alike AS return_pace
    FROM steps
    WINDOW alike AS (PARTITION BY station_id, is_weekend, hour)
)
SELECT station_id,
    sum(rentals)::BIGINT AS observed_rentals,
    sum(if(was_empty, minutes, 0))::BIGINT AS empty_minutes,
    coalesce(sum(minutes * rental_pace) FILTER (was_empty), 0) AS lost_rentals,
    sum(returned)::BIGINT AS observed_returns,
    sum(if(was_full, minutes, 0))::BIGINT AS full_minutes,
    coalesce(sum(minutes * return_pace) FILTER (was_full), 0) AS lost_returns,
    sum(
        if(was_empty AND rental_pace IS NULL, minutes, 0)
        + if(was_full AND return_pace IS NULL, minutes, 0)
    )::BIGINT AS unvalued_minutes,
    count(*) FILTER (is_truck_move) AS truck_steps
FROM valued
GROUP BY ALL
