-- Casting to eleven decimals removes binary noise before a value is rounded or compared.
WITH zones AS (
    SELECT
        neighborhood_cluster, ingested_at_utc, ingested_at_local, snapshot_date, time_period,
        hour_of_day,
        count(DISTINCT station_id) AS total_stations,
        count(*) FILTER (is_critically_low_bikes) AS stations_low_bikes,
        count(*) FILTER (is_critically_low_docks) AS stations_low_docks,
        count(*) FILTER (station_role = 'source') AS source_stations,
        count(*) FILTER (station_role = 'sink') AS sink_stations,
        count(*) FILTER (station_role = 'neutral') AS neutral_stations,
        count(*) FILTER (v <= -0.5) AS critical_drain_stations,
        count(*) FILTER (v > -0.5 AND v <= -0.2) AS moderate_drain_stations,
        sum(num_bikes_available)::BIGINT AS total_bikes_available,
        sum(num_docks_available)::BIGINT AS total_docks_available,
        sum(total)::BIGINT AS total_operational_capacity,
        round((sum(num_bikes_available) / nullif(sum(total), 0))::DECIMAL(24, 11), 4) AS stock,
        round(avg(availability_pct)::DECIMAL(24, 11), 4) AS mean_share,
        round(min(availability_pct)::DECIMAL(24, 11), 4) AS least_share,
        round(avg(v)::DECIMAL(24, 11), 4) AS trend,
        fsum(v)::DECIMAL(24, 11) AS flow,
        round(min(est_minutes_to_empty)::DECIMAL(24, 11), 1) AS soonest
    FROM (
        SELECT *, depletion_velocity_per_min AS v, total_operational_capacity AS total
        FROM {zoned_snapshots}
    )
    GROUP BY ALL
), polls AS (
    SELECT ingested_at_utc,
        sum(total_bikes_available) / nullif(sum(total_operational_capacity), 0) AS system_stock
    FROM zones
    GROUP BY ALL
)
SELECT zones.* EXCLUDE (stock, mean_share, least_share, trend, flow, soonest),
    stock::DOUBLE AS cluster_availability_pct,
    mean_share::DOUBLE AS avg_station_availability_pct,
    least_share::DOUBLE AS min_station_availability_pct,
    trend::DOUBLE AS avg_depletion_velocity,
    round(flow, 4)::DOUBLE AS net_cluster_flow,
    soonest::DOUBLE AS min_est_minutes_to_empty,
    CASE
        WHEN flow IS NULL THEN 'unknown'
        WHEN abs(flow) < 0.3 THEN 'balanced'
        ELSE if(abs(flow) >= 1, 'strong', 'mild') || if(flow < 0, '_outflow', '_inflow')
    END AS cluster_flow_direction,
    round((
        coalesce(stock, 0.5) / 2
        + 0.3 * (total_stations - stations_low_bikes) / total_stations
        + 0.2 * (1 + greatest(-1, least(0, trend)))
    )::DECIMAL(24, 11), 4)::DOUBLE AS cluster_health_score,
    (stations_low_bikes + stations_low_docks + 2) // 3 AS recommended_truck_dispatches,
    ingested_at_utc = (SELECT max(ingested_at_utc) FROM polls) AS is_latest_snapshot,
    round(system_stock::DECIMAL(24, 11), 4)::DOUBLE AS system_availability_pct
FROM zones JOIN polls USING (ingested_at_utc)
