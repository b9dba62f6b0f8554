-- Staging without a lookback limit.
SELECT *,
    timezone('America/Mexico_City', ingested_at_utc) AS ingested_at_local,
    hour(ingested_at_local) AS hour_of_day,
    dayofweek(ingested_at_local) + 1 AS day_of_week,
    strftime(ingested_at_local, '%Y-%m-%d') AS snapshot_date,
    CASE
        WHEN hour_of_day IN (7, 8, 9) THEN 'morning_rush'
        WHEN hour_of_day IN (18, 19, 20) THEN 'evening_rush'
        ELSE 'off_peak'
    END AS time_period,
    station_last_reported_utc + INTERVAL 16 MINUTES <= ingested_at_utc AS is_stale_reading
FROM {snapshots_without_nan}
WHERE is_installed AND is_renting
    AND strftime(ingested_at_local, '%H:%M') NOT BETWEEN '00:30' AND '04:59'
