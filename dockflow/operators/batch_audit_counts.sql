-- Files, malformed files and records per dynamic feed and folder hour.
WITH typed AS (
    SELECT feed, year, month, day, hour, json_valid(body) AS ok,
           json_array_length(CASE WHEN json_valid(body) THEN body END,
                             CASE feed WHEN 'station_status' THEN '$.data.stations' ELSE '$.data.alerts' END) AS n
    FROM feed_documents WHERE feed IN ('station_status', 'system_alerts')
)
SELECT feed, year, month, day, hour, count(*) AS n_files, count(*) FILTER (WHERE NOT ok) AS n_malformed,
       CAST(coalesce(sum(CASE WHEN ok THEN coalesce(n, 0) END), 0) AS BIGINT) AS n_records
FROM typed GROUP BY ALL
