WITH polled AS (
    SELECT *, max(ingested_at_utc) OVER () AS run_at,
        timezone('America/Mexico_City', ingested_at_utc) AS local,
        strftime(local, '%H:%M') BETWEEN '00:30' AND '04:59' AS closed
    FROM station_snapshots
    QUALIFY ingested_at_utc >= run_at - INTERVAL 48 HOURS
)
SELECT * FROM {audit_of_polled}
