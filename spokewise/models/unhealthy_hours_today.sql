SELECT audit_date, audit_hour, actual_polls, stations_observed, expected_stations, coverage_pct,
    audit_status
FROM {ingestion_audit}
WHERE NOT hour_is_healthy AND audit_date = timezone('America/Mexico_City', run_at)::DATE
