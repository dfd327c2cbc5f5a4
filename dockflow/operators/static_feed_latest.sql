-- Newest parseable landed document of each static feed.
SELECT feed, object_name, poll_ts, body
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY poll_ts DESC, object_name) AS rn
    FROM feed_documents WHERE hour IS NULL AND json_valid(body)
)
WHERE rn = 1
