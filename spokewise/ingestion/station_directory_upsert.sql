SELECT station_id, name, short_name, lat, lon, capacity, doc_id,
    min(fetched_at_utc) OVER (PARTITION BY station_id) AS first_seen_utc,
    fetched_at_utc AS last_seen_utc
FROM {information_entries}
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY fetched_at_utc DESC, doc_id DESC, entry_position DESC
) = 1
