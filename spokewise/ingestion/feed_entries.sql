-- Every entry of every readable station list, as JSON.
SELECT feed, doc_id, group_id, fetched_at_utc, verdict, standard_fields,
    TRY_CAST(body ->> 'last_updated' AS BIGINT) AS last_updated,
    unnest(stations) AS e, generate_subscripts(stations, 1) AS entry_position
FROM {checked_documents}
