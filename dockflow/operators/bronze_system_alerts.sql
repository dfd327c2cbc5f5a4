-- Alert records of landed system_alerts documents; a folder hour with a malformed file yields nothing.
WITH docs AS (SELECT * FROM feed_documents WHERE feed = 'system_alerts'),
bad AS (SELECT DISTINCT year, month, day, hour FROM docs WHERE NOT json_valid(body)),
good AS (
    SELECT * FROM docs d
    WHERE json_valid(body) AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE b.year = d.year AND b.month = d.month AND b.day = d.day AND b.hour = d.hour)
),
records AS (
    SELECT year, month, day, hour, unnest(from_json(json_extract(body, '$.data.alerts'), '[{"alert_id":"VARCHAR","type":"VARCHAR","summary":"VARCHAR","description":"VARCHAR","url":"VARCHAR","station_ids":["VARCHAR"],"last_updated":"BIGINT","times":[{"start":"BIGINT","end":"BIGINT"}]}]')) AS r
    FROM good
)
SELECT r.alert_id, r.type, r.summary, r.description, r.url, r.station_ids, r.last_updated, r.times,
       year, month, day, hour
FROM records
