SELECT station_id, ingested_at_utc, bikes AS num_bikes_available,
    earlier.ingested_at_utc AS prior_ingested_at_utc,
    CASE WHEN is_step THEN change / minutes END AS depletion_velocity_per_min,
    CASE WHEN is_step AND change < 0 THEN least(-bikes / depletion_velocity_per_min, 999) END
        AS est_minutes_to_empty
FROM {readings}
