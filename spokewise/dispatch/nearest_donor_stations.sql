SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other.station_id) AS place,
    other.station_id AS donor_id, distance_m, (other.bikes - other.docks) // 2 AS spare_bikes
FROM {distances_from_short_stations}
WHERE other.bikes - other.docks >= 2
QUALIFY place <= 3
