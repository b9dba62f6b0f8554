WITH candidates AS {enriched_rows}
SELECT doc_id, entry_position, station_id, ingested_at_utc,
    list_sort(missing || out_of_range) AS failed_columns,
    array_to_string(
        list_transform(
            failed_columns,
            lambda c: c || if(list_contains(missing, c), ' is missing', ' is out of range')
        ),
        '; '
    ) AS error
FROM {faults_of_candidates}
WHERE len(failed_columns) > 0
