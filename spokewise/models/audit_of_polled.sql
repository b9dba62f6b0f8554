-- The hourly audit over a relation named `polled`: snapshots with `local`, `closed` and `run_at`.
WITH hours AS (
    SELECT date_trunc('hour', local) AS start, run_at,
        count(DISTINCT ingested_at_utc) AS polls,
        count(DISTINCT station_id) AS observed,
        count(DISTINCT station_id) FILTER (is_renting) AS renting,
        avg(if(station_last_reported_utc + INTERVAL 16 MINUTES <= ingested_at_utc, 1, 0)) AS stale,
        bool_and(closed) AS closed
    FROM polled
    GROUP BY ALL
)
SELECT start::DATE AS audit_date, hour(start) AS audit_hour, start AS audit_hour_start,
    polls AS actual_polls, 4::BIGINT AS expected_polls, observed AS stations_observed,
    renting AS stations_renting, best AS expected_stations,
    polls / 4 AS poll_completion_rate,
    round((observed / best)::DECIMAL(18, 11), 4)::DOUBLE AS coverage_pct,
    round(stale::DECIMAL(18, 11), 4)::DOUBLE AS stale_reading_rate,
    closed AS is_system_closed,
    start = date_trunc('hour', timezone('America/Mexico_City', run_at)) AS is_in_progress,
    polls = 1 AND NOT is_in_progress AS gap_detected,
    10 * observed < 9 * best AS low_coverage_detected,
    false AS high_staleness_detected,
    CASE WHEN NOT is_in_progress THEN NOT gap_detected AND NOT low_coverage_detected END
        AS hour_is_healthy,
    ['in_progress', 'gap', 'low_coverage', 'system_closed', 'healthy'][
        list_position([is_in_progress, gap_detected, low_coverage_detected, closed, true], true)
    ] AS audit_status,
    run_at
FROM (SELECT *, max(observed) OVER () AS best FROM hours)
