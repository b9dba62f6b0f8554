SELECT *
FROM {staged_history}
WHERE ingested_at_utc >= (SELECT max(ingested_at_utc) FROM station_snapshots) - INTERVAL 48 HOURS
