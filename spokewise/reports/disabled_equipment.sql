SELECT station_id, timezone('America/Mexico_City', ingested_at_utc)::DATE AS local_date,
    count(DISTINCT ingested_at_utc) AS polls,
    max(num_bikes_disabled) AS max_bikes_disabled, max(num_docks_disabled) AS max_docks_disabled,
    count(DISTINCT ingested_at_utc) FILTER (num_bikes_available + num_docks_available = 0)
        AS closed_polls,
    count(DISTINCT ingested_at_utc) FILTER (
        num_bikes_available + num_bikes_disabled + num_docks_available + num_docks_disabled
        != capacity
    ) AS mismatch_polls
FROM station_snapshots
WHERE is_installed AND num_bikes_available >= 0 AND num_bikes_disabled >= 0
    AND num_docks_available >= 0 AND num_docks_disabled >= 0
GROUP BY ALL
