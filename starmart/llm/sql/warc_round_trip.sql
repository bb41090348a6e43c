SELECT
    page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS latest,
        payload_bytes >= 1000 AND page_id < latest AS is_revisit
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    )
)
