SELECT feed, doc_id, verdict, len(stations) AS entry_count, missing_fields
FROM {checked_documents}
