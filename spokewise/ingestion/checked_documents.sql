-- Both station feeds with their parsed station list, missing fields and verdict.
WITH documents AS (
    SELECT 'status_feed' AS feed, *, [
        'station_id', 'num_bikes_available', 'num_bikes_disabled', 'num_docks_available',
        'num_docks_disabled', 'is_installed', 'is_renting', 'is_returning', 'last_reported'
    ] AS standard_fields
    FROM status_feed
    UNION ALL
    SELECT 'information_feed', *, ['station_id', 'name', 'short_name', 'lat', 'lon', 'capacity']
    FROM information_feed
), parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM documents
), listed AS (
    SELECT *, CASE WHEN json_type(body, '$.data.stations') = 'ARRAY'
        THEN json_extract(body, '$.data.stations[*]') END AS stations
    FROM parsed
), named AS (
    SELECT *, flatten(list_transform(stations, lambda entry: json_keys(entry))) AS fields
    FROM listed
), lacking AS (
    SELECT *, CASE WHEN stations IS NOT NULL
        THEN list_sort(list_filter(standard_fields, lambda f: NOT list_contains(fields, f)))
    END AS missing_fields
    FROM named
)
SELECT *,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN stations IS NULL THEN 'no_station_list'
        WHEN len(missing_fields) > 0 THEN 'missing_fields'
        WHEN json_type(body, '$.last_updated') LIKE '%BIGINT' THEN 'ok'
        ELSE 'no_time'
    END AS verdict
FROM lacking
