WITH polled AS (
    SELECT *, max(ingested_at_utc) OVER () - INTERVAL 6 HOURS AS run_at,
        timezone('America/Mexico_City', ingested_at_utc) AS local,
        hour(local) < 6 AS closed
    FROM station_snapshots
    QUALIFY ingested_at_utc BETWEEN run_at - INTERVAL 168 HOURS AND run_at
), staged AS (
    SELECT
        * REPLACE (
            availability_pct < 0.15 AS is_critically_low_bikes,
            dock_pct < 0.15 AS is_critically_low_docks
        ),
        local AS ingested_at_local
    FROM polled
    WHERE is_installed AND is_renting AND NOT closed
), audit AS {audit_of_polled}
SELECT * FROM {kpis_of_staged}
