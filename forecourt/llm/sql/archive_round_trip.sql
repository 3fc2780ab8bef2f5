-- The record of each page. Equal payloads of 1,000 bytes or more are stored with the last page.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
stored AS (
    SELECT
        *,
        CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS holder
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN holder <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(holder, page_id) AS refers_to,
    CAST(NULL AS VARCHAR) AS problem
FROM stored
