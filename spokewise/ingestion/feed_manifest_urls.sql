WITH parsed AS MATERIALIZED (
    SELECT *, json_extract(payload, '$.data.en.feeds[*]') AS feeds
    FROM feed_manifests
    WHERE json_valid(payload)
), usable AS (
    SELECT *
    FROM (SELECT *, unnest(feeds) AS f, generate_subscripts(feeds, 1) AS place FROM parsed)
    QUALIFY bool_and(
        coalesce(json_type(f, 'name') = 'VARCHAR' AND json_type(f, 'url') = 'VARCHAR', false)
    ) OVER (PARTITION BY doc_id)
)
SELECT doc_id, f ->> 'name' AS feed_name, f ->> 'url' AS url, group_id, fetched_at_utc,
    rank() OVER (PARTITION BY group_id ORDER BY fetched_at_utc DESC, doc_id DESC) = 1 AS is_current
FROM usable
QUALIFY row_number() OVER (PARTITION BY doc_id, feed_name ORDER BY place DESC) = 1
