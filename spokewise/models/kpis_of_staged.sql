-- The KPI model over relations named `staged` and `audit`.
WITH polls AS (
    SELECT ingested_at_utc, ingested_at_local,
        count(DISTINCT station_id) AS stations_reporting,
        sum(num_bikes_available)::BIGINT AS total_bikes_available,
        sum(num_docks_available)::BIGINT AS total_docks_available,
        sum(total_operational_capacity)::BIGINT AS total_operational_capacity,
        count(*) FILTER (num_bikes_available = 0) AS empty_stations,
        count(*) FILTER (num_docks_available = 0) AS full_stations,
        count(*) FILTER (is_critically_low_bikes OR is_critically_low_docks)
            AS stations_to_rebalance,
        round((
            sum(num_bikes_available) / nullif(sum(total_operational_capacity), 0)
        )::DECIMAL(18, 11), 4)::DOUBLE AS system_availability_pct
    FROM staged
    GROUP BY ALL
)
SELECT today.*,
    before.system_availability_pct AS system_availability_pct_24h_ago,
    before.empty_stations AS empty_stations_24h_ago,
    before.full_stations AS full_stations_24h_ago,
    before.stations_to_rebalance AS stations_to_rebalance_24h_ago,
    round(today.system_availability_pct - before.system_availability_pct, 4)
        AS system_availability_delta_24h,
    today.empty_stations - before.empty_stations AS empty_stations_delta_24h,
    today.full_stations - before.full_stations AS full_stations_delta_24h,
    today.stations_to_rebalance - before.stations_to_rebalance AS stations_to_rebalance_delta_24h,
    (
        SELECT round(avg((audit_status IN ('healthy', 'system_closed'))::INT), 4)
        FROM audit
        WHERE NOT is_in_progress
            AND audit_hour_start + INTERVAL 24 HOURS >= timezone('America/Mexico_City', run_at)
    ) AS uptime_24h,
    today.ingested_at_utc = (SELECT max(ingested_at_utc) FROM polls) AS is_latest_snapshot
FROM polls AS today
LEFT JOIN polls AS before
    ON floor(epoch(today.ingested_at_utc)) - floor(epoch(before.ingested_at_utc))
        BETWEEN 85500 AND 87300
QUALIFY row_number() OVER (
    PARTITION BY today.ingested_at_utc ORDER BY before.ingested_at_utc DESC
) = 1
