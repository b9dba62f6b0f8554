WITH alerts AS {active_alerts}, velocity AS {station_velocity}
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'alerts_have_velocity_source' AS rule, count(*) AS rows_checked,
        (SELECT count(*) FROM alerts ANTI JOIN velocity USING (station_id, ingested_at_utc))
            AS failures
    FROM alerts
    UNION ALL
    SELECT 'empty_stations_get_max_priority', count(*),
        count(*) FILTER (dispatch_priority_score < 1)
    FROM alerts
    WHERE 0 = CASE alert_type
        WHEN 'BIKE_SHORTAGE' THEN num_bikes_available
        WHEN 'DOCK_OVERFLOW' THEN num_docks_available
    END
    UNION ALL
    SELECT 'no_duplicate_empty_station_alerts', count(*), count(*) FILTER (num_bikes_available = 0)
    FROM alerts
    WHERE alert_type IN ('IMMINENT_EMPTY', 'CRITICAL_DRAIN')
    UNION ALL
    SELECT 'velocity_sign_consistent', count(*), count(*) FILTER (
        abs(depletion_velocity_per_min) > 0.001
        AND sign(depletion_velocity_per_min) = sign(prior_bikes_available - num_bikes_available)
    )
    FROM velocity
    WHERE depletion_velocity_per_min IS NOT NULL
)
