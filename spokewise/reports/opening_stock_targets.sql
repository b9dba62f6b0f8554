WITH balances AS (
    SELECT station_id, local::DATE AS day, bikes + docks AS size, is_truck_move,
        sum(if(is_truck_move, 0, change))
            OVER (PARTITION BY station_id, day ORDER BY ingested_at_utc) AS balance
    FROM {judged_readings}
    WHERE is_step
), days AS (
    SELECT station_id, day, max(size) AS size, count(*) FILTER (is_truck_move) AS moves,
        max(greatest(-balance, 0)) AS drawdown, max(greatest(balance, 0)) AS rise
    FROM balances
    GROUP BY ALL
)
SELECT station_id, isodow(day) > 5 AS is_weekend, count(*) AS days,
    arg_max(size, day) AS usable_docks, avg(drawdown) AS usual_drawdown, avg(rise) AS usual_rise,
    least(greatest(round((usable_docks + avg(drawdown - rise)) / 2), 0), usable_docks)::BIGINT
        AS target_bikes,
    avg(drawdown + rise) >= usable_docks AND max(drawdown + rise) > 0 AS needs_day_visit,
    sum(moves)::BIGINT AS truck_steps
FROM days
GROUP BY station_id, is_weekend
