SELECT * EXCLUDE (doc_id, entry_position, failed_columns)
FROM {validated_rows}
WHERE len(failed_columns) = 0
