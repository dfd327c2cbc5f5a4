-- Status and record count of every landed document.
WITH typed AS (
    SELECT object_name, feed, json_valid(body) AS ok,
           CASE WHEN json_valid(body) THEN body END AS doc,
           CASE feed WHEN 'station_status' THEN '$.data.stations' ELSE '$.data.alerts' END AS list_path
    FROM feed_documents
),
judged AS (
    SELECT object_name, feed,
           CASE WHEN NOT ok THEN 'malformed'
                WHEN feed NOT IN ('station_status', 'system_alerts') THEN 'ok'
                WHEN json_type(doc, '$.data') IS NULL OR json_type(doc, '$.data') = 'NULL' THEN 'no_data'
                WHEN json_type(doc, list_path) IS DISTINCT FROM 'ARRAY' OR json_array_length(doc, list_path) = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           json_array_length(doc, list_path) AS n
    FROM typed
)
SELECT object_name, feed, status,
       CAST(CASE WHEN status = 'ok' AND feed IN ('station_status', 'system_alerts') THEN n ELSE 0 END AS BIGINT) AS n_records
FROM judged
