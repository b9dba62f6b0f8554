-- The haversine distance from every short station to every current station.
WITH stations AS {current_stations}
SELECT s.station_id, other,
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(other.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(other.lat))
            * pow(sin(radians(other.lon - s.lon) / 2), 2)
    ))))::BIGINT AS distance_m
FROM stations AS s JOIN stations AS other ON s.is_short
