-- Enriched rows with the columns that fail validation.
WITH candidates AS {enriched_rows}
SELECT * EXCLUDE (missing, out_of_range), list_sort(missing || out_of_range) AS failed_columns
FROM {faults_of_candidates}
