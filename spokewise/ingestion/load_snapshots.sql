SELECT * EXCLUDE (doc_id, entry_position) FROM {enriched_rows}
