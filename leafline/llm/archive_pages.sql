WITH payloads AS (
    SELECT DISTINCT page_id, coalesce(html, '') AS payload FROM pages WHERE page_id IS NOT NULL
), hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 1 + 5 * i, 5))::INT]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to
FROM hashed
