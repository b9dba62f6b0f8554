SELECT last_poll_utc, resumed_at_utc,
    (epoch_us(resumed_at_utc) - epoch_us(last_poll_utc)) // 1000000 AS silent_seconds,
    if(resumed_at_utc > last_poll_utc + INTERVAL 60 MINUTES, 'error', 'warn') AS level
FROM (
    SELECT ingested_at_utc AS resumed_at_utc,
        lag(ingested_at_utc) OVER (ORDER BY ingested_at_utc) AS last_poll_utc
    FROM (SELECT DISTINCT ingested_at_utc FROM station_snapshots)
)
WHERE resumed_at_utc > last_poll_utc + INTERVAL 30 MINUTES
