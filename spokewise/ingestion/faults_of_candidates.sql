-- A relation of snapshots named `candidates`, with each row's missing and out-of-range columns.
SELECT * EXCLUDE (row_json),
    list_filter(
        json_keys(row_json),
        lambda c: json_type(row_json, c) = 'NULL' AND c NOT LIKE '%_pct'
    ) AS missing,
    list_filter(
        json_keys(row_json),
        lambda c: CASE
            WHEN c = 'lat' THEN abs(lat) > 90
            WHEN c = 'lon' THEN abs(lon) > 180
            WHEN c LIKE '%_pct' THEN (row_json ->> c)::DOUBLE NOT BETWEEN 0 AND 1
            WHEN c LIKE 'num_%' OR c LIKE '%capacity' THEN (row_json ->> c)::BIGINT < 0
        END
    ) AS out_of_range
FROM (SELECT *, to_json(candidates) AS row_json FROM candidates)
