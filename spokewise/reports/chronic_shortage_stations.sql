WITH stations AS (
    SELECT neighborhood_cluster, station_id, count(DISTINCT ingested_at_utc) AS polls,
        count(DISTINCT ingested_at_utc) FILTER (is_critically_low_bikes) AS low_polls
    FROM (SELECT *, {zone_of_position} AS neighborhood_cluster FROM station_snapshots)
    WHERE is_installed AND is_renting
    GROUP BY ALL
)
SELECT neighborhood_cluster,
    row_number() OVER (PARTITION BY neighborhood_cluster ORDER BY low_polls DESC, station_id)
        AS place,
    station_id, polls, low_polls, low_polls / polls AS low_share
FROM stations
WHERE low_polls > 0
QUALIFY place <= 10
