WITH entries AS (SELECT *, len(failed_columns) = 0 AS valid FROM {validated_rows})
SELECT doc_id, fetched_at_utc AS ingested_at_utc,
    if(count(valid) > 0, 'ok', 'error') AS status,
    count(valid) AS station_count,
    count(*) FILTER (valid) AS valid_rows,
    count(*) FILTER (NOT valid) AS validation_errors,
    count(*) FILTER (valid) AS rows_written,
    count(*) FILTER (valid AND is_critically_low_bikes) AS critical_bike_alerts,
    count(*) FILTER (valid AND is_critically_low_docks) AS critical_dock_alerts,
    coalesce(
        list(station_id ORDER BY entry_position) FILTER (valid AND is_critically_low_bikes), []
    ) AS bike_alert_stations,
    coalesce(
        list(station_id ORDER BY entry_position) FILTER (valid AND is_critically_low_docks), []
    ) AS dock_alert_stations,
    true AS dry_run
FROM status_feed LEFT JOIN entries USING (doc_id)
GROUP BY doc_id, fetched_at_utc
