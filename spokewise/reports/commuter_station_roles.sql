WITH marked AS (
    SELECT *,
        is_step AND isodow(local) <= 5 AND hour(local) IN (7, 8, 9) AS morning,
        is_step AND isodow(local) <= 5 AND hour(local) IN (18, 19, 20) AS evening
    FROM {readings}
), stations AS (
    SELECT station_id,
        sum(change) FILTER (morning) / sum(minutes) FILTER (morning) AS am,
        sum(change) FILTER (evening) / sum(minutes) FILTER (evening) AS pm
    FROM marked
    GROUP BY ALL
)
SELECT station_id,
    am AS morning_velocity,
    if(am <= -0.1, 'source', if(am >= 0.1, 'sink', 'neutral')) AS morning_role,
    pm AS evening_velocity,
    if(pm <= -0.1, 'source', if(pm >= 0.1, 'sink', 'neutral')) AS evening_role,
    morning_role || evening_role IN ('sourcesink', 'sinksource') AS reverses
FROM stations
