-- Each page's payload size and base32 SHA-1, and whether it is the response or a revisit of it.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           range(32),
           lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               ('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1
           ]
       ), '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM grouped
