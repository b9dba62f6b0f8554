-- One reading per operating station and poll, with the step that leads to it, if any.
WITH chosen AS (
    SELECT station_id, ingested_at_utc, num_bikes_available AS bikes, num_docks_available AS docks,
        timezone('America/Mexico_City', ingested_at_utc) AS local
    FROM station_snapshots
    WHERE is_installed AND is_renting AND bikes >= 0 AND docks >= 0
    QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at_utc ORDER BY bikes, docks) = 1
)
SELECT *,
    (epoch_us(ingested_at_utc) - epoch_us(earlier.ingested_at_utc)) // 60000000 AS minutes,
    coalesce(minutes BETWEEN 1 AND 30, false) AS is_step,
    bikes - earlier.bikes AS change
FROM (
    SELECT *, lag(chosen) OVER (PARTITION BY station_id ORDER BY ingested_at_utc) AS earlier
    FROM chosen
)
