SELECT feed, field, list_contains(standard_fields, field) AS is_standard,
    count(DISTINCT doc_id) AS documents, count(*) AS entries,
    count(*) FILTER (json_type(e, '$."' || field || '"') = 'NULL') AS null_entries,
    min(fetched_at_utc) AS first_seen_utc, max(fetched_at_utc) AS last_seen_utc
FROM (SELECT *, unnest(json_keys(e)) AS field FROM {feed_entries})
GROUP BY ALL
