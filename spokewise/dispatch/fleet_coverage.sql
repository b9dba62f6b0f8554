WITH fleet AS (
    SELECT {zone_of_position} AS depot_zone, capacity, shift_hours
    FROM (SELECT *, depot_lat AS lat, depot_lon AS lon FROM trucks WHERE capacity > 0)
),
zones AS (
    SELECT
        neighborhood_cluster, ingested_at_utc, hour_of_day, recommended_truck_dispatches,
        count(*) FILTER (depot_zone = neighborhood_cluster) AS trucks_on_shift,
        coalesce(sum(capacity) FILTER (depot_zone = neighborhood_cluster), 0)::BIGINT
            AS capacity_on_shift,
        count(depot_zone) AS fleet_on_shift
    FROM {zone_health}
    LEFT JOIN fleet ON list_contains(shift_hours, hour_of_day)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (fleet_on_shift),
    greatest(recommended_truck_dispatches - trucks_on_shift, 0) AS trucks_short,
    (fleet_on_shift - sum(recommended_truck_dispatches) OVER (PARTITION BY ingested_at_utc))::BIGINT
        AS system_spare_trucks
FROM zones
