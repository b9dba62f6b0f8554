WITH places AS (
    SELECT station_id, ingested_at_utc AS seen, {zone_of_position} AS zone
    FROM station_snapshots
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
    QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at_utc ORDER BY lat, lon) = 1
), placed AS (
    SELECT timezone('America/Mexico_City', started_at_utc) AS local,
        coalesce(a.zone, 'unknown') AS from_zone, coalesce(b.zone, 'unknown') AS to_zone,
        (epoch_us(ended_at_utc) - epoch_us(started_at_utc)) // 1000000 AS seconds
    FROM trips
    ASOF LEFT JOIN places AS a ON a.station_id = start_station_id AND started_at_utc >= a.seen
    ASOF LEFT JOIN places AS b ON b.station_id = end_station_id AND ended_at_utc >= b.seen
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        AND started_at_utc <= ended_at_utc
), flows AS (
    SELECT local::DATE AS local_date,
        CASE
            WHEN hour(local) IN (7, 8, 9) THEN 'morning_rush'
            WHEN hour(local) IN (18, 19, 20) THEN 'evening_rush'
            ELSE 'off_peak'
        END AS time_period,
        from_zone, to_zone, count(*) AS trip_count, median(seconds::DOUBLE) AS median_seconds
    FROM placed
    GROUP BY ALL
)
SELECT there.*, there.trip_count - coalesce(back.trip_count, 0) AS net_trips
FROM flows AS there
LEFT JOIN flows AS back
    ON (back.local_date, back.time_period, back.from_zone, back.to_zone)
        = (there.local_date, there.time_period, there.to_zone, there.from_zone)
