-- One row per needed place and per offered bike, numbered within the zone and paired by number.
WITH single_bikes AS (
    SELECT station_id, neighborhood_cluster, is_short,
        row_number() OVER (
            PARTITION BY neighborhood_cluster, is_short ORDER BY size DESC, station_id
        ) AS bike_no
    FROM (
        SELECT *, abs(bikes - (bikes + docks) // 2) AS size, unnest(range(size))
        FROM (SELECT *, {zone_of_position} AS neighborhood_cluster FROM {current_stations})
        WHERE is_short OR is_overflowing
    )
)
SELECT neighborhood_cluster, offer.station_id AS from_station_id,
    need.station_id AS to_station_id, count(*) AS bikes_moved
FROM single_bikes AS offer JOIN single_bikes AS need USING (neighborhood_cluster, bike_no)
WHERE need.is_short AND NOT offer.is_short
GROUP BY ALL
