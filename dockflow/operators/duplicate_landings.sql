-- Payloads landed more than once per feed, keyed by the SHA-256 of the body.
SELECT feed, sha256(body) AS body_sha256, count(*) AS n_copies,
       min(object_name) AS first_object_name, max(object_name) AS last_object_name,
       min(poll_ts) AS first_poll_ts, max(poll_ts) AS last_poll_ts
FROM feed_documents
GROUP BY ALL
HAVING count(*) > 1
