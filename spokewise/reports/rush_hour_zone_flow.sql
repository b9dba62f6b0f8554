SELECT neighborhood_cluster, snapshot_date, time_period, count(DISTINCT station_id) AS stations,
    sum(if(change > 0, change, 0))::BIGINT AS bikes_gained,
    sum(if(change < 0, -change, 0))::BIGINT AS bikes_lost,
    bikes_gained - bikes_lost AS net_bikes,
    rank() OVER (PARTITION BY snapshot_date, time_period ORDER BY net_bikes) AS drain_rank
FROM (SELECT *, num_bikes_available - prior_bikes_available AS change FROM {zoned_history})
WHERE depletion_velocity_per_min IS NOT NULL
GROUP BY neighborhood_cluster, snapshot_date, time_period
