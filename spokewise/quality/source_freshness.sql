SELECT TIMESTAMPTZ '2023-01-31 15:30:00+00' AS checked_at, last_loaded_at,
    trunc((epoch_us(checked_at) - epoch_us(last_loaded_at)) / 1e6)::BIGINT AS age_seconds,
    CASE
        WHEN last_loaded_at + INTERVAL 30 MINUTES >= checked_at THEN 'pass'
        WHEN last_loaded_at + INTERVAL 60 MINUTES >= checked_at THEN 'warn'
        ELSE 'error'
    END AS status
FROM (SELECT max(ingested_at_utc) AS last_loaded_at FROM station_snapshots)
