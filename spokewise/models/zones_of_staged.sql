-- The zoning model over a relation named `staged`.
SELECT *,
    {zone_of_position} AS neighborhood_cluster,
    if(
        abs(depletion_velocity_per_min) >= 0.1,
        if(depletion_velocity_per_min < 0, 'source', 'sink'),
        'neutral'
    ) AS station_role
FROM {velocity_of_staged}
