-- The velocity model over a relation named `staged`.
SELECT
    station_id, short_name, name, lat, lon, num_bikes_available, num_docks_available,
    total_operational_capacity, availability_pct, dock_pct, is_critically_low_bikes,
    is_critically_low_docks, is_stale_reading,
    earlier.bikes AS prior_bikes_available,
    earlier.poll AS prior_ingested_at_utc,
    minutes AS minutes_since_prior_snapshot,
    (num_bikes_available - earlier.bikes) / step AS depletion_velocity_per_min,
    (num_docks_available - earlier.docks) / step AS dock_fill_velocity_per_min,
    CASE WHEN depletion_velocity_per_min < 0
        THEN least(greatest(num_bikes_available, 0) / -depletion_velocity_per_min, 999)
    END AS est_minutes_to_empty,
    CASE
        WHEN depletion_velocity_per_min IS NULL THEN 'unknown'
        WHEN depletion_velocity_per_min <= -0.5 THEN 'critical_drain'
        WHEN depletion_velocity_per_min <= -0.2 THEN 'moderate_drain'
        WHEN depletion_velocity_per_min <= -0.05 THEN 'slow_drain'
        WHEN depletion_velocity_per_min < 0.05 THEN 'stable'
        ELSE 'refilling'
    END AS velocity_status,
    hour_of_day, day_of_week, time_period, snapshot_date, ingested_at_utc, ingested_at_local
FROM (
    SELECT *,
        (epoch_us(ingested_at_utc) - epoch_us(earlier.poll)) // 60000000 AS minutes,
        CASE WHEN minutes BETWEEN 1 AND 30 THEN minutes END AS step
    FROM (
        SELECT *, lag(struct_pack(
            poll := ingested_at_utc, bikes := num_bikes_available, docks := num_docks_available
        )) OVER (
            PARTITION BY station_id
            ORDER BY ingested_at_utc, num_bikes_available NULLS FIRST,
                num_docks_available NULLS FIRST, short_name NULLS FIRST, name NULLS FIRST,
                lat NULLS FIRST, lon NULLS FIRST, capacity NULLS FIRST,
                num_bikes_disabled NULLS FIRST, num_docks_disabled NULLS FIRST,
                total_operational_capacity NULLS FIRST, availability_pct NULLS FIRST,
                dock_pct NULLS FIRST, is_critically_low_bikes, is_critically_low_docks,
                is_returning, station_last_reported_utc NULLS FIRST, feed_last_updated_utc
        ) AS earlier
        FROM staged
    )
)
