WITH readings AS (SELECT *, local::DATE AS local_date FROM {readings})
SELECT station_id, local_date, c.ingested_at_utc AS closed_at_utc,
    o.ingested_at_utc AS opened_at_utc, c.bikes AS closing_bikes, o.bikes AS opening_bikes,
    o.bikes - c.bikes AS bikes_change, 10 * o.bikes < o.bikes + o.docks AS opens_low
FROM readings AS c JOIN readings AS o USING (station_id, local_date)
WHERE c.local::TIME < TIME '00:30:00' AND hour(o.local) = 5
QUALIFY row_number() OVER (
    PARTITION BY station_id, local_date ORDER BY closed_at_utc DESC, opened_at_utc
) = 1
