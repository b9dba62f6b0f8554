WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_id AS a, other.station_id AS b, other.bikes
    FROM {distances_from_short_stations}
    WHERE other.is_short AND distance_m <= 500
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.a, links.b, links.bikes FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS station_id, min(b) AS hotspot_id, count(*) AS hotspot_stations,
    count(*) FILTER (bikes = 0) AS empty_stations
FROM reached
GROUP BY a
