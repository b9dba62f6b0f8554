SELECT station_id, earlier.local::DATE AS local_date,
    sum(minutes)::BIGINT AS observed_minutes,
    sum(if(earlier.bikes = 0, minutes, 0))::BIGINT AS empty_minutes,
    sum(if(earlier.docks = 0, minutes, 0))::BIGINT AS full_minutes,
    sum(if(earlier.bikes > 0 AND earlier.docks > 0, minutes, 0)) / sum(minutes) AS service_level
FROM {readings}
WHERE is_step
GROUP BY ALL
