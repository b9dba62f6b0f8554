WITH staged AS {staged_history}
SELECT station_id, ingested_at_utc, num_bikes_available, num_docks_available,
    prior_bikes_available, prior_ingested_at_utc, depletion_velocity_per_min,
    est_minutes_to_empty, velocity_status,
    timezone('UTC', ingested_at_utc)::DATE AS ingest_date,
    ingest_date = (SELECT timezone('UTC', max(ingested_at_utc))::DATE FROM station_snapshots)
        AS refreshed
FROM {velocity_of_staged}
