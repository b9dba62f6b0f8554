-- Unvalidated snapshot rows with their place in the feed.
WITH information AS MATERIALIZED {information_entries}, status AS (
    SELECT *,
        if(json_type(e, 'station_id') = 'VARCHAR', e ->> 'station_id', NULL) AS id,
        list_transform(
            [
                'num_bikes_available', 'num_bikes_disabled', 'num_docks_available',
                'num_docks_disabled', 'last_reported'
            ],
            lambda f: if(json_type(e, f) LIKE '%BIGINT', (e ->> f)::BIGINT, NULL)
        ) AS numbers,
        list_transform(
            ['is_installed', 'is_renting', 'is_returning'],
            lambda f: coalesce(
                json_extract(e, f)::VARCHAR = 'true'
                    OR TRY_CAST(json_extract(e, f)::VARCHAR AS DOUBLE) != 0,
                false
            )
        ) AS flags,
        (
            SELECT arg_max(i.doc_id, (i.fetched_at_utc, i.doc_id))
            FROM information AS i
            WHERE i.group_id = s.group_id AND i.fetched_at_utc <= s.fetched_at_utc
        ) AS information_id
    FROM {feed_entries} AS s
    WHERE feed = 'status_feed' AND verdict = 'ok'
)
SELECT id AS station_id, short_name, name, lat, lon, capacity,
    numbers[1] AS num_bikes_available, numbers[2] AS num_bikes_disabled,
    numbers[3] AS num_docks_available, numbers[4] AS num_docks_disabled,
    numbers[1] + numbers[3] AS total_operational_capacity,
    round_even(numbers[1] * 1e4 / nullif(total_operational_capacity, 0), 0) / 1e4
        AS availability_pct,
    round_even(numbers[3] * 1e4 / nullif(total_operational_capacity, 0), 0) / 1e4 AS dock_pct,
    coalesce(availability_pct < 0.1, false) AS is_critically_low_bikes,
    coalesce(dock_pct < 0.1, false) AS is_critically_low_docks,
    flags[1] AS is_installed, flags[2] AS is_renting, flags[3] AS is_returning,
    to_timestamp(numbers[5]) AS station_last_reported_utc,
    to_timestamp(last_updated) AS feed_last_updated_utc,
    status.fetched_at_utc AS ingested_at_utc, status.doc_id, status.entry_position
FROM status
LEFT JOIN information ON information.doc_id = information_id AND information.station_id = id
