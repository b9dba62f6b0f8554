WITH fetches AS (
    SELECT *, (name, short_name, lat, lon, capacity) AS description
    FROM {information_entries}
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, fetched_at_utc ORDER BY doc_id DESC, entry_position DESC
    ) = 1
), changes AS (
    SELECT * FROM fetches
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY station_id ORDER BY fetched_at_utc)
)
SELECT station_id, row_number() OVER w AS version, name, short_name, lat, lon, capacity,
    fetched_at_utc AS valid_from_utc, lead(fetched_at_utc) OVER w AS valid_to_utc,
    valid_to_utc IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at_utc)
