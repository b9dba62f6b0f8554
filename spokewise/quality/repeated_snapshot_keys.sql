SELECT station_id, ingested_at_utc, count(*) AS copies, count(DISTINCT s) AS versions,
    CASE
        WHEN versions = 1 THEN 'repeat'
        WHEN count(DISTINCT (num_bikes_available, num_docks_available)) > 1 THEN 'conflict'
        ELSE 'variant'
    END AS kind,
    min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes
FROM station_snapshots AS s
GROUP BY station_id, ingested_at_utc
HAVING copies > 1
