-- Each document's words, and the places at which a bare licence mention starts.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM worded
), mentions AS (
    SELECT doc_id, place,
        CASE
            WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
            WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
            WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved'
        END AS label
    FROM places
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded
LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
