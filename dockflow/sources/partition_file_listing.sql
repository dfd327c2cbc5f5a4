-- Landed station_status files of folder hour 2026-03-11 08 with byte lengths.
SELECT object_name AS path, CAST(strlen(body) AS BIGINT) AS length
FROM feed_documents
WHERE feed = 'station_status' AND year = '2026' AND month = '03' AND day = '11' AND hour = '08'
