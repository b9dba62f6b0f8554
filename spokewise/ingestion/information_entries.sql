-- The typed entries of usable information documents.
SELECT doc_id, group_id, fetched_at_utc, entry_position,
    if(json_type(e, 'station_id') = 'VARCHAR', e ->> 'station_id', NULL) AS station_id,
    if(json_type(e, 'name') = 'VARCHAR', e ->> 'name', NULL) AS name,
    if(json_type(e, 'short_name') = 'VARCHAR', e ->> 'short_name', NULL) AS short_name,
    TRY_CAST(json_extract(e, 'lat')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST(json_extract(e, 'lon')::VARCHAR AS DOUBLE) AS lon,
    if(json_type(e, 'capacity') LIKE '%BIGINT', (e ->> 'capacity')::BIGINT, NULL) AS capacity
FROM {feed_entries}
WHERE feed = 'information_feed' AND verdict = 'ok'
