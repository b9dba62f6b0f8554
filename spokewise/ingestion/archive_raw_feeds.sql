SELECT feed, doc_id, group_id, fetched_at_utc,
    strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM (
    SELECT 'status_feed' AS feed, * FROM status_feed
    UNION ALL SELECT 'information_feed', * FROM information_feed
    UNION ALL SELECT 'feed_manifests', * FROM feed_manifests
)
