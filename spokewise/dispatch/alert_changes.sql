WITH recent AS {staged_snapshots},
latest AS (SELECT max(ingested_at_utc) AS poll FROM recent),
compared AS (
    SELECT poll FROM latest
    UNION ALL
    SELECT max(ingested_at_utc) FROM recent, latest WHERE ingested_at_utc <= poll - INTERVAL 1 MINUTE
), staged AS (
    SELECT * FROM recent
    ANTI JOIN compared ON ingested_at_utc < poll AND ingested_at_utc > poll - INTERVAL 1 MINUTE
), zoned AS (
    SELECT *, dense_rank() OVER (ORDER BY ingested_at_utc DESC) AS age
    FROM {zones_of_staged}
    QUALIFY age <= 2
), worst AS (
    -- The severities happen to sort from worst to mildest.
    SELECT station_id, alert_type,
        min(alert_severity) FILTER (age = 2) AS before, min(alert_severity) FILTER (age = 1) AS now
    FROM {alerts_of_zoned}
    GROUP BY ALL
)
SELECT station_id, (SELECT max(ingested_at_utc) FROM zoned) AS ingested_at_utc, alert_type,
    CASE
        WHEN now IS NULL AND NOT EXISTS (
            SELECT * FROM zoned
            WHERE age = 1 AND zoned.station_id = worst.station_id AND if(
                alert_type IN ('CRITICAL_DRAIN', 'IMMINENT_EMPTY'),
                depletion_velocity_per_min,
                num_bikes_available + num_docks_available
            ) IS NOT NULL
        ) THEN 'unconfirmed'
        WHEN now IS NULL THEN 'cleared'
        WHEN before IS NULL THEN 'raised'
        ELSE if(now > before, 'eased', 'escalated')
    END AS change,
    before AS previous_severity, now AS alert_severity
FROM worst
WHERE before IS DISTINCT FROM now
