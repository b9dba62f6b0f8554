WITH signals AS (
    SELECT station_id, 'BIKE_SHORTAGE' AS alert_type, ingested_at_utc AS poll
    FROM station_snapshots WHERE is_installed AND is_renting AND is_critically_low_bikes
    UNION
    SELECT station_id, 'DOCK_OVERFLOW', ingested_at_utc
    FROM station_snapshots WHERE is_installed AND is_renting AND is_critically_low_docks
), marked AS (
    SELECT *, if(poll < lag(poll) OVER w + INTERVAL 30 MINUTES, 0, 1) AS opens
    FROM signals
    WINDOW w AS (PARTITION BY station_id, alert_type ORDER BY poll)
)
SELECT station_id, alert_type, min(poll) AS started_at_utc, max(poll) AS last_seen_at_utc,
    count(*) AS polls
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY station_id, alert_type ORDER BY poll) AS incident
    FROM marked
)
GROUP BY station_id, alert_type, incident
